"""Properties of cleaning on generated feed rows (the rows are made up by Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.operators import cleaning

ROWS = "archive string, row_no bigint, id bigint, date string, source string, measure_one double, measure_two bigint"

row = st.tuples(
    st.sampled_from(["d/2024/01/02/a.zip", "d/2024/01/03/b.zip", "d/2024/01/01/c.zip"]),
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from(["2024-01-02", "2024-1-2", "2024-01-03", "2024-02-30", " 2024-01-02", "x"])),
    st.one_of(st.none(), st.sampled_from(["A", "B", "a", " A"])),
    st.one_of(st.none(), st.just(1.0), st.just(float("nan")), st.floats(-5, 5, allow_nan=False)),
    st.integers(0, 3),
)
tables = st.lists(row, min_size=0, max_size=30, unique_by=lambda r: (r[0], r[1]))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                  key=repr)


@SETTINGS
@given(tables)
def test_cleaning_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, ROWS)
    clean = cleaning.clean_feed(df)
    assert _sorted(cleaning.clean_feed(df.repartition(3))) == _sorted(clean)
    again = clean.select(
        F.col("meta_filename").alias("archive"), F.lit(1).cast("bigint").alias("row_no"),
        F.col("stock_id").alias("id"), F.date_format("trading_datetime", "yyyy-MM-dd").alias("date"),
        F.col("broker").alias("source"), "measure_one", "measure_two")
    assert _sorted(cleaning.clean_feed(again).drop("meta_filename")) == _sorted(clean.drop("meta_filename"))


@SETTINGS
@given(tables)
def test_kept_and_dropped_make_the_input(spark, rows):
    df = spark.createDataFrame(rows, ROWS)
    kept = cleaning.drop_blank_id(df).count()
    assert kept + df.filter("id IS NULL").count() == len(rows)
    audit = {r["step"]: r["n_rows"] for r in cleaning.row_audit(df).collect()}
    assert sum(audit.values()) == len(rows)
    assert audit["kept"] == cleaning.clean_feed(df).count()


WORDS = ["acme", "Corp", "ÉMILE", "ltd", "the", "beta", "sons", "9", "x1"]
SEPS = [" ", ", ", ".", "&", "'s ", "\n", "-"]
text = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPS)), min_size=0, max_size=25).map(
    lambda parts: "".join(w + s for w, s in parts))
alias = st.lists(st.sampled_from(WORDS), min_size=1, max_size=3).map(" ".join)


@SETTINGS
@given(st.lists(text, min_size=1, max_size=5), st.lists(alias, min_size=1, max_size=6))
def test_tagging_matches_sliding_window(spark, bodies, aliases):
    # Bodies and aliases are generated text, not real companies.
    import regex

    from landfall.operators import entities

    def toks(s):
        return [t for t in regex.split(r"[^\p{L}\p{N}]+", s.lower()) if t]

    body_df = spark.createDataFrame(list(enumerate(bodies)), "article_id bigint, body string")
    alias_df = spark.createDataFrame([(a, str(i)) for i, a in enumerate(aliases)], "alias string, org_perm_id string")
    got = {(r[0], r[1]) for r in entities.tag_companies(body_df, alias_df).collect()}
    want = set()
    for aid, body in enumerate(bodies):
        bt = toks(body)
        for oid, a in enumerate(aliases):
            at = toks(a)
            if at and any(bt[i:i + len(at)] == at for i in range(len(bt) - len(at) + 1)):
                want.add((aid, str(oid)))
    assert got == want


spans = st.lists(st.tuples(st.integers(0, 12), st.integers(1, 4), st.sampled_from(["X", "Y", "Z"])),
                 min_size=0, max_size=15)


@SETTINGS
@given(spans)
def test_drop_contained_matches_brute_force(spark, rows):
    from landfall.operators.matching import drop_contained

    df = spark.createDataFrame([("d", s, n, c) for s, n, c in rows], "doc string, _start int, _len int, code string")
    got = sorted((r["_start"], r["_len"], r["code"]) for r in drop_contained(df, ["doc"]).collect())
    want = sorted((s, n, c) for s, n, c in rows
                  if not any(s2 <= s and s + n <= s2 + n2 and n2 > n for s2, n2, _ in rows))
    assert got == want


dates = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40)), min_size=0, max_size=25)


@SETTINGS
@given(dates)
def test_missing_weekdays_matches_day_walk(spark, rows):
    import datetime as dt

    from landfall.operators import quality

    base = dt.datetime(2023, 12, 25)
    feed = spark.createDataFrame(
        sorted({(b, 1, base + dt.timedelta(days=d), 1.0, 1) for b, d in rows}),
        "broker string, stock_id bigint, trading_datetime timestamp, measure_one double, measure_two bigint")
    got = sorted((r["broker"], r["missing_date"]) for r in quality.check_missing_weekdays(feed).collect())
    want = []
    for b in sorted({b for b, _ in rows}):
        days = sorted({d for bb, d in rows if bb == b})
        for d in range(days[0] + 1, days[-1]):
            day = (base + dt.timedelta(days=d)).date()
            if d not in days and day.weekday() < 5:
                want.append((b, day))
    assert got == want


deliveries = st.lists(st.tuples(st.sampled_from(["f1.zip", "f2.zip", "f3.zip"]), st.integers(1, 5),
                                st.sampled_from(["A", "B"]), st.integers(0, 9)),
                      min_size=0, max_size=25, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(deliveries)
def test_out_of_order_rows_match_running_max(spark, rows):
    import datetime as dt

    from landfall.operators import monitoring

    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(b, 1, base + dt.timedelta(days=d), f, n) for f, n, b, d in rows],
        "broker string, stock_id bigint, trading_datetime timestamp, meta_filename string, row_no bigint")
    got = sorted((r["meta_filename"], r["row_no"], r["prior_max"])
                 for r in monitoring.chronological_consistency(df).collect())
    want = []
    for b in {b for _, _, b, _ in rows}:
        prior = None
        for f, n, bb, d in sorted(r for r in rows if r[2] == b):
            day = base + dt.timedelta(days=d)
            if prior is not None and day < prior:
                want.append((f, n, prior))
            prior = day if prior is None else max(prior, day)
    assert got == sorted(want)
