"""Growth, hashtags and saved runs, compared with plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime

import pytest

from reachlens.plans import monitoring, post_trends
from reachlens.plans.tables import delivered_posts
from reachlens.schema import POSTS
from reachlens.sources import tables
from tests.conftest import rows_of, sf_dir


@pytest.mark.parametrize(
    "caption,found",
    [
        ("#Sale now #sale #2024 #2day", ["sale", "2day"]),
        ("a#no &#no #É_é", ["é_é"]),
        ("##twice #a#b", ["twice", "a"]),
        ("", []),
        (None, None),
    ],
)
def test_hashtags_of_a_caption(spark, caption, found):
    df = spark.createDataFrame([(caption,)], "caption string")
    assert df.select(post_trends.hashtags("caption")).first()[0] == found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_equals_comparing_neighbours(spark, folder):
    versions = defaultdict(dict)
    for r in delivered_posts(spark, sf_dir(folder)).collect():
        versions[r.post_id][(r.loaded_at, r.batch_id)] = r
    want = {}
    for post, own in versions.items():
        ordered = [own[k] for k in sorted(own)]
        for a, b in zip(ordered, ordered[1:]):
            gains = [None if None in (x, y) or min(x, y) < 0 else y - x for x, y in
                     ((a[c], b[c]) for c in ("likes", "comments", "shares", "reach"))]
            days = (b.loaded_at - a.loaded_at).total_seconds() / 86400
            want[post, b.batch_id] = (a.batch_id, days, *gains, any(g is not None and g < 0 for g in gains))
    got = post_trends.post_growth(spark, sf_dir(folder)).collect()
    assert len(got) == len(want) > 0
    for r in got:
        before, days, *rest = want[r.post_id, r.batch_id]
        assert (r.previous_batch_id, r.likes_gain, r.comments_gain, r.shares_gain, r.reach_gain, r.shrunk) == (before, *rest)
        assert math.isclose(r.days, days, abs_tol=1e-9)
        per_day = None if r.reach_gain is None or days == 0 else r.reach_gain / days
        assert r.reach_per_day == pytest.approx(per_day)


def test_hashtags_count_posts_once_a_month(spark):
    # Made-up posts: one segment, ten posts in two months, one delivered twice.
    def post(i, caption, month, reach, batch=1):
        row = dict.fromkeys(POSTS.names)
        row.update(post_id=str(i), platform="Facebook", post_type="Link", post_content=caption, reach=reach,
                   batch_id=batch, loaded_at=datetime(2024, 5, batch), post_timestamp=month and datetime(2024, month, 9))
        return tuple(row.values())

    rows = [post(i, "#One #one", 1, 10) for i in range(4)] + [post(i, "#ONE #two", 2, 1000) for i in range(4, 6)]
    rows += [post(0, "#one again", 1, 10, 2), post(7, None, 2, 10), post(8, "#one", None, 10), post(9, "#two", 4, None)]
    folder = tables.fresh_dir(spark, "hashtags")
    spark.createDataFrame(rows, POSTS).write.parquet(tables.table_path(folder, "raw_posts"))
    got = {(r["month"], r["hashtag"]): r for r in rows_of(post_trends.hashtag_trends(spark, folder))}
    counts = {k: (r["n_posts"], r["n_before"], r["n_trending"]) for k, r in got.items()}
    assert counts == {
        (date(2024, 1, 1), "one"): (4, 0, 0),
        (date(2024, 2, 1), "one"): (2, 4, 2),
        (date(2024, 2, 1), "two"): (2, 0, 2),
        (date(2024, 4, 1), "two"): (1, 0, 0),
    }
    mean = (6 * math.log(11) + 2 * math.log(1001)) / 8
    assert got[date(2024, 2, 1), "two"]["mean_lift"] == pytest.approx(math.log(1001) - mean)
    assert got[date(2024, 4, 1), "two"]["mean_lift"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_are_measured_on_the_posts_of_their_time(spark, folder):
    weights = [r for r in tables.model_weights(spark, sf_dir(folder)).collect() if r.model_type == "linear"]
    segments, trained = defaultdict(list), {}
    for w in weights:
        segments[w.run_id, w.platform, w.post_type].append(w)
        trained[w.run_id] = w.trained_at
    current = {}
    for p in delivered_posts(spark, sf_dir(folder)).collect():
        if p.post_id not in current or (p.loaded_at, p.batch_id) > (current[p.post_id].loaded_at, current[p.post_id].batch_id):
            current[p.post_id] = p
    n_posts, errors = defaultdict(int), defaultdict(list)
    for p in current.values():
        runs = [(t, run) for run, t in trained.items() if p.post_timestamp and t <= p.post_timestamp]
        if not runs:
            continue
        run = max(runs)[1]
        n_posts[run] += 1
        held = segments.get((run, p.platform, p.post_type), [])
        counts = (p.likes, p.comments, p.shares, p.reach)
        if len(held) == 1 and None not in counts and min(counts) >= 0:
            w = held[0]
            raw = (w.alpha_raw, w.beta_raw, w.gamma_raw, w.intercept)
            a, b, c, intercept = (w.alpha_likes, w.beta_comments, w.gamma_shares, 0) if None in raw else raw
            x = [math.log1p(math.log1p(v)) for v in counts[:3]]
            errors[run].append(intercept + a * x[0] + b * x[1] + c * x[2] - math.log1p(p.reach))
    got = monitoring.saved_run_monitoring(spark, sf_dir(folder)).collect()
    assert sorted(r.run_id for r in got) == sorted(trained)
    for r in got:
        own = errors[r.run_id]
        assert (r.trained_at, r.n_posts, r.n_scored) == (trained[r.run_id], n_posts[r.run_id], len(own))
        assert r.bias == (pytest.approx(sum(own) / len(own)) if own else None)
        assert r.mae == (pytest.approx(sum(map(abs, own)) / len(own)) if own else None)
