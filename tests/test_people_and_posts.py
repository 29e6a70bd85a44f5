"""Related posts, recommendations, churn scores, messenger circles and the adjusted experiment report on small rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from feedlens.operators import churn, circles, experiments, recommend
from feedlens.plans import report_jobs
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

AS_OF = dt.datetime(2024, 6, 17)
DAY = dt.timedelta(days=1)


def _feed(spark, rows):
    """Rows of (user, post, action, time[, group])."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], "iOS", 1, 20, "c", "ads", r[4] if len(r) > 4 else 1) for r in rows], FEED_SCHEMA)


def test_likes_of_a_very_active_user_are_paired_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PIECE", 7)
    liked = {1: range(40), 2: range(20, 60), 3: [5, 25, 45], 4: [5]}
    rows = [(user, post) for user, posts in liked.items() for post in posts]
    expected = {}
    for posts in liked.values():
        for pair in combinations(sorted(posts), 2):
            expected[pair] = expected.get(pair, 0) + 1
    found = recommend.liked_pairs(spark.createDataFrame(rows, "user_id long, post_id long")).collect()
    assert {(r.low, r.high): r.shared for r in found} == {pair: n for pair, n in expected.items() if n >= 2}


def test_recommendations_are_unseen_and_fill_the_feed(spark):
    t = AS_OF - DAY
    likes = [(user, post, "like", t) for user in (1, 2, 3) for post in (10, 11, 12)] + [(4, 10, "like", t), (4, 11, "view", t)]
    rows = likes + [(5, 99, "view", t), (6, 10, "like", t - 30 * DAY), (4, 12, "like", AS_OF), (7, 10, "view", AS_OF)]
    found = recommend.recommendations(_feed(spark, rows), AS_OF, k=2).orderBy("user_id", "rank").collect()
    by_user = {user: [(r.post_id, r.score) for r in found if r.user_id == user] for user in {r.user_id for r in found}}
    # User 4 likes post 10, whose likers (4 then, and the old liker 6) share 3 with post 12; post 11 was seen.
    assert by_user[4] == [(12, pytest.approx(3 / 5))]
    # User 5 likes nothing and gets what most users liked.
    assert by_user[5] == [(10, 0.0), (11, 0.0)]
    assert set(by_user) == {4, 5}


def test_churn_scores_tell_leavers_and_ignore_later_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for user in range(300):
        # Every third user stays away from a random day on, three days before the scores at the latest;
        # the others come on most days.
        end = rng.integers(4, 19) if user % 3 == 0 else 28
        rows += [(user, 1, "view", AS_OF - 21 * DAY + int(d) * DAY + dt.timedelta(hours=int(rng.integers(1, 23)))) for d in range(end) if rng.random() < 0.7]
    feed, messages = _feed(spark, rows), spark.createDataFrame([(900, 1, AS_OF - DAY, "iOS", 1, 20, "c", "ads")], MESSAGE_SCHEMA)
    scores = {r.user_id: r for r in churn.churn_scores(feed, messages, AS_OF).collect()}
    week = {r[0] for r in rows if AS_OF - 7 * DAY <= r[3] < AS_OF}
    assert set(scores) == week | {900}
    back = {r[0] for r in rows if r[3] >= AS_OF}
    gone, stayed = ([scores[u].churn_probability for u in week if (u in back) == here] for here in (False, True))
    assert np.mean([g > s for g in gone for s in stayed]) > 0.85
    assert all(r.last_active == max(t for u, _, _, t in rows if u == r.user_id and t < AS_OF) for r in scores.values() if r.user_id != 900)
    earlier = {r.user_id: r for r in churn.churn_scores(feed.where(feed.time < AS_OF), messages, AS_OF).collect()}
    assert {u: r.churn_probability for u, r in earlier.items()} == pytest.approx({u: r.churn_probability for u, r in scores.items()})


def test_churn_scores_without_anything_to_learn_from(spark):
    feed = _feed(spark, [(1, 1, "view", AS_OF - DAY), (2, 1, "x", AS_OF - 6 * DAY), (3, 1, "view", AS_OF)])
    nothing = spark.createDataFrame([], MESSAGE_SCHEMA)
    scores = {r.user_id: r.churn_probability for r in churn.churn_scores(feed, nothing, AS_OF).collect()}
    assert set(scores) == {1, 2} and 0 < scores[1] < scores[2] < 1
    assert churn.churn_scores(feed.limit(0), nothing, AS_OF).count() == 0


def test_a_rerun_replaces_the_scores_of_its_date(spark, sf001, tmp_path):
    target = str(tmp_path / "scores")
    first = report_jobs.churn_scores(spark, sf001, target=target).count()
    report_jobs.churn_scores(spark, sf001, as_of="2024-06-16", target=target)
    assert report_jobs.churn_scores(spark, sf001, target=target).count() == first
    stored = {str(r["as_of"]): r["count"] for r in spark.read.parquet(target).groupBy("as_of").count().collect()}
    assert stored["2024-06-17"] == first and len(stored) == 2


def test_prior_habits_are_taken_out(spark):
    before, during = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 12)
    rows = []
    for user in range(40):
        group, habit = user % 2, user // 2 % 5
        for time, likes in ((before, habit), (during, habit + group)):
            rows += [(user, post, "view", time, group) for post in range(10)] + [(user, post, "like", time, group) for post in range(likes)]
    dates, prior = ("2024-06-10", "2024-06-16"), ("2024-05-27", "2024-06-09")
    found = experiments.prior_adjusted_report(_feed(spark, rows), dates, prior, [(0, 1), (0, 7), (8, 9)]).orderBy("control", "treatment").collect()
    assert (found[0].control_n, found[0].treatment_n) == (20, 20)
    assert found[0].effect == pytest.approx(1) and found[0].adjusted_effect == pytest.approx(1)
    assert found[0].adjusted_p_value is None and found[0].p_value > 0.01 and found[0].variance_ratio < 0.2
    assert (found[1].control_n, found[1].treatment_n, found[1].effect) == (20, 0, None)
    assert tuple(found[2])[2:] == (0, 0, *[None] * 6)


def test_circles_stay_together_in_equal_groups(spark):
    rng = np.random.default_rng(8)
    names = rng.permutation(100_000)[:1200]
    # 200 circles of 6 users, one sender who writes everybody, and one user who only writes to themselves.
    pairs = [(6 * c + i, 6 * c + (i + k) % 6) for c in range(200) for i in range(6) for k in (1, 2) for _ in range(3)]
    rows = [(int(names[a]), int(names[b])) for a, b in pairs] + [(200_000, int(u)) for u in names] + [(200_001, 200_001)]
    messages = spark.createDataFrame(rows, "user_id long, receiver_id long")
    found = circles.split_circles(circles.circles(messages)).collect()
    group = {r.user_id: r.exp_group for r in found}
    assert len(found) == len(group) == 1202
    for circle in {r.cluster_id for r in found}:
        assert len({r.exp_group for r in found if r.cluster_id == circle}) == 1
    shares = np.bincount(list(group.values()), minlength=5) / 1202
    assert shares.min() > 0.18 and shares.max() < 0.22
    assert np.mean([group[names[a]] == group[names[b]] for a, b in pairs]) > 0.8
    again = circles.split_circles(circles.circles(messages.repartition(3))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_circles_of_no_messages(spark):
    nothing = spark.createDataFrame([], "user_id long, receiver_id long")
    assert circles.split_circles(circles.circles(nothing, rounds=1)).count() == 0
