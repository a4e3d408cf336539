"""Small hand-built inputs for the rules where the obvious call goes wrong."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudframe.functions.columns import strict_iso_date
from fraudframe.operators import features as feat
from fraudframe.operators import ordered
from fraudframe.operators import profiling as prof
from fraudframe.operators.cleaning import (
    deduplicate, exclude_key_pairs, fill_constant, impute_mean,
)
from fraudframe.operators.joins import join_with_suffixes
from fraudframe.operators.ordered import exact_quantiles, running_totals
from fraudframe.operators.profiling import target_correlation
from fraudframe.sources.exports import load_csv
from fraudframe.sources.ingest import SchemaMismatch, csv_scan, normalize, read_raw
from fraudframe.sources.tables import CUSTOMERS


def test_csv_keeps_leading_zeros_and_nulls_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="fraudframe-csv-")
    path = os.path.join(folder, "customers.csv")
    # Made-up customer rows for the test.
    with open(path, "w") as fh:
        fh.write("customer_id,name,age,email,phone,country,credit_score,join_date\n")
        fh.write("1,Ann,30,a@x,555,01234,700,2020-01-01\n")
        fh.write("2,Bob,NA,N/A,,NA,abc,2020-01-02\n")
    df = csv_scan(spark, path, CUSTOMERS)
    rows = {r["customer_id"]: r for r in df.collect()}
    assert rows[1]["country"] == "01234"
    assert rows[2]["country"] is None and rows[2]["email"] is None and rows[2]["phone"] is None
    assert rows[2]["age"] is None and rows[2]["credit_score"] is None


def test_csv_reads_gapped_integers_and_quoted_line_breaks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fraudframe-csv-"), "customers.csv")
    # Made-up customer rows for the test.
    with open(path, "w") as fh:
        fh.write("customer_id,name,age,email,phone,country,credit_score,join_date\n")
        fh.write('99180.0,"Ann\nLee ""A""",30.5,a@x,555,X,7e2,2020-01-01\n')
    row = csv_scan(spark, path, CUSTOMERS).first()
    assert (row.customer_id, row.name, row.age, row.credit_score) == (99180, 'Ann\nLee "A"', None, 700)
    assert csv_scan(spark, path).first().customer_id == "99180.0"


@pytest.mark.parametrize("copies", [10, 97])
def test_correlation_with_a_constant_is_null(spark, copies):
    rows = [(0.1, float(i), i % 2, 1) for i in range(copies)]
    df = spark.createDataFrame(rows, "same double, varies double, Class long, all_fraud long")
    got = {r.column_name: r.r for r in target_correlation(df, ["same", "varies"]).collect()}
    assert got["same"] is None and got["varies"] is not None
    assert all(r.r is None for r in target_correlation(df, ["same", "varies"], "all_fraud").collect())


def test_normalize_nulls_tokens_and_nan_only(spark):
    df = spark.createDataFrame([("NA", float("nan")), (" NA", 1.0), ("na", 2.0), ("", 3.0)],
                               "s string, d double")
    got = [tuple(r) for r in normalize(df).collect()]
    assert got == [(None, None), (" NA", 1.0), ("na", 2.0), (None, 3.0)]


def test_schema_mismatch_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="fraudframe-schema-")
    spark.createDataFrame([(1, "x")], "customer_id bigint, name string") \
        .write.parquet(os.path.join(folder, "customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, folder, "customers")


def test_anti_join_keeps_rows_with_missing_customer(spark):
    rows = spark.createDataFrame([("t", 1), ("t", 2), ("t", None)],
                                 "transaction_id string, customer_id bigint")
    deny = spark.createDataFrame([("t", 1)], "transaction_id string, customer_id bigint")
    got = sorted(r["customer_id"] or 0 for r in exclude_key_pairs(rows, deny).collect())
    assert got == [0, 2]


def test_dedup_treats_null_as_equal(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0), ("a", None), ("a", None)],
                               "k string, v double")
    assert deduplicate(df).count() == 2


def test_impute_mean_on_integers(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x bigint")
    assert sorted(r["x"] for r in impute_mean(df, ["x"]).collect()) == [1.0, 1.5, 2.0]


def test_fill_constant_casts_numbers_first(spark):
    df = spark.createDataFrame([(1,), (None,)], "zip_code bigint")
    assert sorted(r[0] for r in fill_constant(df, {"zip_code": "Unknown"}).collect()) == \
        ["1", "Unknown"]


def test_null_keys_match_only_when_asked(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, l int")
    right = spark.createDataFrame([("a", 3), (None, 4)], "k string, r int")
    assert join_with_suffixes(left, right, "k").count() == 1
    assert join_with_suffixes(left, right, "k", null_safe=True).count() == 2


def test_suffixes_on_shared_columns(spark):
    left = spark.createDataFrame([(1, "x")], "k int, country string")
    right = spark.createDataFrame([(1, "y")], "k int, country string")
    assert join_with_suffixes(left, right, "k").columns == ["k", "country_x", "country_y"]


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 4, 10]] + [("a", None)],
                               "g string, v double")
    q = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    assert (q["q1"], q["q2"], q["q3"]) == (1.75, 3.0, 5.5)


def test_quantiles_with_heavy_repeats(spark):
    import numpy as np

    vals = [0.0] * 500 + list(np.linspace(-3, 7, 301))
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    q = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"]).first()
    want = np.quantile(np.array(vals), [0.1, 0.5, 0.9])
    assert np.allclose([q["a"], q["b"], q["c"]], want)


def test_buckets_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_ROWS", 300)
    for n in (3_000, 30_000):
        values = np.random.default_rng(3).lognormal(0, 2, n)
        df = spark.createDataFrame([("g", float(v)) for v in values] + [("h", 1.0)], "g string, v double")
        bucketed = ordered.assign_buckets(df, ["g"], "v").groupBy("g", "__bucket").agg(F.count("v").alias("n"), F.min("v"), F.max("v"))
        rows = sorted(tuple(r)[1:] for r in bucketed.collect() if r["g"] == "g")
        assert len(rows) == n // 300 + (n % 300 > 0) and max(r[1] for r in rows) <= 450
        assert all(a[3] < b[2] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("bucket_rows", [250_000, 3])
def test_running_totals_equal_a_plain_cumulative_sum(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(ordered, "BUCKET_ROWS", bucket_rows)
    import numpy as np

    rng = np.random.default_rng(5)
    vals = rng.integers(0, 50, 400)
    df = spark.createDataFrame([(int(i % 3), float(v), int(i)) for i, v in enumerate(vals)],
                               "g int, v double, id int")
    got = {(r["g"], r["id"]): r["c"] for r in
           running_totals(df, ["g"], "v", ["v", "id"], None, "c").collect()}
    for g in range(3):
        ids = [i for i in range(400) if i % 3 == g]
        order = sorted(ids, key=lambda i: (vals[i], i))
        for rank, i in enumerate(order):
            assert got[(g, i)] == rank


def test_duplicate_counts_treat_null_as_a_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "k string")
    assert prof.duplicate_key_count(df, "k").first()["surplus"] == 1
    assert prof.uniqueness_report(df, ["k"]).first()["distinct"] == 1


def test_iqr_fences_and_strict_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 0, 0, 1]], "x double")
    r = prof.iqr_outliers(df, ["x"]).first()
    assert (r["lower"], r["upper"], r["outliers"], r["percent"]) == (0.0, 0.0, 1, 20.0)


def test_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "x double")
    rows = {r["bin"]: r["count"] for r in prof.histogram(df, ["x"], 25).collect()}
    assert len(rows) == 25 and rows[25] == 1 and sum(rows.values()) == 4


def test_constant_column_histogram_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = sorted(prof.histogram(df, ["x"], 2).collect(), key=lambda r: r["bin"])
    assert rows[0]["lower"] == 2.5 and rows[1]["upper"] == 3.5


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (4.0, 3.0, 5.0), (10.0, 9.0, 5.0), (None, 50.0, 5.0)],
        "x double, y double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in prof.correlation_matrix(df, ["x", "y", "c"])
         .collect()}
    assert math.isclose(r[("x", "y")], 0.979864, abs_tol=1e-6)
    assert r[("x", "y")] == r[("y", "x")]
    assert r[("x", "c")] is None


def test_null_group_key_gets_null_count(spark):
    df = spark.createDataFrame([("a", "t1"), ("a", "t2"), (None, "t3")], "k string, id string")
    got = {r["id"]: r["n"] for r in feat.group_count(df, ["k"], "id", "n").collect()}
    assert got == {"t1": 2, "t2": 2, "t3": None}


def test_city_mean_is_row_weighted(spark):
    rows = [("C", "x", f"t{i}") for i in range(3)] + [("C", "y", "t9")]
    df = spark.createDataFrame(rows, "country string, city string, id string")
    got = {r["avg"] for r in feat.nested_count_mean(df, "country", "city", "id", "avg").collect()}
    assert got == {2.5}


def test_strict_dates(spark):
    df = spark.createDataFrame([("2020-01-31",), ("2031-02-30",), ("27/04/2022",),
                                ("2016-06-09 19:19:00",), (" 2020-01-01",), (None,)], "d string")
    got = [r[0] for r in df.select(strict_iso_date("d")).collect()]
    assert str(got[0]) == "2020-01-31" and got[1:] == [None] * 5


def test_days_since_latest_counts_whole_days(spark):
    df = spark.createDataFrame([("2020-01-01",), ("2020-03-01",), ("bad",)], "join_date string")
    got = sorted((r["join_date"], r["d"]) for r in
                 feat.days_since_latest(df, "join_date", "d").collect())
    assert got == [("2020-01-01", 60), ("2020-03-01", 0), ("bad", None)]


def test_bucket_rare_only_above_threshold(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    kept = feat.fit_top_values(df, ["v"], top=2)
    assert sorted((r[0] for r in feat.apply_top_values(df, kept).collect())) == \
        ["Other", "Other", "a", "a", "b"]
    kept3 = feat.fit_top_values(df, ["v"], top=3)
    assert kept3["v"] is None


def test_unseen_category_codes_minus_one(spark):
    vocab = feat.fit_vocabulary(spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "v string"), "v", "code")
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "v string")
    got = {r["v"]: r["code"] for r in feat.ordinal_codes(df, "v", vocab, "code").collect()}
    assert got == {"a": 0, "b": 1, "z": -1, None: None}


def test_vocabulary_codes_follow_code_points_across_ranges(spark):
    values = {"".join(chr(c) for c in np.random.default_rng(k).choice([65, 97, 233, 0x65E5, 0x1F600], 6)) for k in range(3000)}
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.v: r.code for r in feat.fit_vocabulary(df, "v", "code").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {v: i for i, v in enumerate(sorted(values))}


def test_activity_before_counts_only_earlier_payments(spark):
    day = datetime.datetime(2026, 1, 5, tzinfo=datetime.timezone.utc)
    at = [day + datetime.timedelta(hours=h, microseconds=u) for h, u in
          [(0, 0), (0, 0), (0, 1), (24, 0), (24, 1), (24, 2), (70, 0), (500, 0)]]
    rows = [("a", t, float(i)) for i, t in enumerate(at)] + [("a", None, 5.0), ("b", at[3], None), ("b", at[4], 2.5)]
    df = spark.createDataFrame(rows, "who string, time timestamp, amount double")
    got = {(r.who, r.micros): tuple(r)[2:] for r in feat.activity_before(df, "who", "time", "amount").collect()}
    micros = {t: (t - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1) for t in at}
    want = {}
    for who in "ab":
        for now in {t for w, t, _ in rows if w == who and t}:
            past = [(t, x) for w, t, x in rows if w == who and t and t < now]
            recent = [x for t, x in past if now - t <= datetime.timedelta(hours=24)]
            want[who, micros[now]] = (len(recent), sum(x or 0 for x in recent), max((micros[t] for t, _ in past), default=None))
    assert got == want


def test_standardizer_uses_population_std(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "x double")
    mean, std = feat.fit_standardizer(df, ["x"])["x"]
    assert mean == 4.25 and math.isclose(std, 3.491060, abs_tol=1e-6)


def test_density_matches_direct_sum(spark):
    import numpy as np

    vals = np.array([1.0, 2.0, 2.0, 4.0, 10.0, 11.5])
    df = spark.createDataFrame([(float(v),) for v in vals], "a double")
    got = sorted(prof.density_curve(df, "a", 20).collect(), key=lambda r: r["point"])
    h = vals.std(ddof=1) * len(vals) ** -0.2
    grid = np.linspace(vals.min(), vals.max(), 20)
    want = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(1) / (
        len(vals) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in got], want, rtol=1e-9)


def test_compare_tables_counts_unmatched_copies(spark):
    left = spark.createDataFrame([(1.0,), (1.0,), (None,)], "v double")
    right = spark.createDataFrame([(1.0,), (None,), (None,)], "v double")
    got = prof.compare_multisets(left, right, ["v"]).first()
    assert (got["rows_left"], got["rows_right"], got["unmatched_left"], got["unmatched_right"],
            got["same"]) == (3, 3, 1, 1, False)


def test_count_points_below_strict_and_inclusive(spark):
    import numpy as np

    from fraudframe.operators.ordered import count_points_below

    rng = np.random.default_rng(9)
    pts = rng.integers(0, 30, 500).astype(float)
    points = spark.createDataFrame([("g", float(v)) for v in pts], "g string, v double")
    probe_vals = [-1.0, 0.0, 3.0, 3.5, 29.0, 40.0]
    probes = spark.createDataFrame([("g", i, v, s) for i, v in enumerate(probe_vals)
                                    for s in (True, False)],
                                   "g string, id int, v double, strict boolean")
    got = {(r["id"], r["strict"]): r["below"] for r in
           count_points_below(points, probes, ["g"], "v", "strict", ["id", "strict"],
                              buckets=5).collect()}
    for i, v in enumerate(probe_vals):
        assert got[(i, True)] == int((pts < v).sum())
        assert got[(i, False)] == int((pts <= v).sum())


def test_bucket_search_counts_cuts_in_few_steps(spark):
    import numpy as np

    from fraudframe.operators.ordered import cut_at

    values = [-1.0, 0.0, 0.5, 3.0, 17.25, 62.0, 63.0, 1e9, None]
    df = spark.createDataFrame([(g, v) for g in ("a", "none") for v in values], "g string, v double")
    for buckets in (2, 3, 44, 64, 300):
        edges = [float(i // 2) for i in range(1, buckets)]
        found = cut_at(df, spark.createDataFrame([("a", edges)], "g string, __cuts array<double>"), ["g"], "v", buckets)
        assert {(r.g, r.v): r["__bucket"] for r in found.collect()} == {
            (g, v): int(np.searchsorted(edges, v)) if g == "a" and v is not None else 0 for g in ("a", "none") for v in values}
        # A comparison for every cut makes code too long to be compiled.
        assert found._jdf.queryExecution().optimizedPlan().toString().count("__cuts#") < 8 + 4 * buckets.bit_length()


def test_denylist_joins_alike_with_and_without_broadcast(spark):
    rows = spark.createDataFrame([("t", 1), ("t", 2), ("t", None), ("u", 1), (None, 1)],
                                 "transaction_id string, customer_id bigint")
    deny = spark.createDataFrame([("t", 1), ("t", 1), ("u", 5), ("v", 1)],
                                 "transaction_id string, customer_id bigint")
    small = sorted(map(tuple, exclude_key_pairs(rows, deny).collect()), key=str)
    large = sorted(map(tuple, exclude_key_pairs(rows, deny, max_rows=0).collect()), key=str)
    assert small == large == sorted([("t", 2), ("t", None), ("u", 1), (None, 1)], key=str)


def test_large_denylist_shuffles_only_rows_that_may_be_listed(spark):
    from fraudframe.operators.joins import may_match

    rows = spark.range(60_000).selectExpr("concat('t', id) AS transaction_id", "id % 7 AS customer_id", "id")
    deny = spark.range(0, 60_000, 20).selectExpr("concat('t', id) AS transaction_id", "id % 7 AS customer_id")
    kept = {r.id for r in exclude_key_pairs(rows, deny, max_rows=0).collect()}
    assert kept == {i for i in range(60_000) if i % 20}
    passed = {r.id for r in rows.where(may_match(deny, ["transaction_id", "customer_id"])).collect()}
    assert passed >= set(range(0, 60_000, 20)) and len(passed) < 3_000 + 600
    assert exclude_key_pairs(rows, deny.limit(0), max_rows=0).count() == 60_000
    as_text = deny.withColumn("customer_id", deny.customer_id.cast("int"))
    assert exclude_key_pairs(rows, as_text, max_rows=0).count() == 57_000


def test_distribution_distances_equal_numpy(spark):
    from fraudframe.operators.profiling import distribution_distances

    rng = np.random.default_rng(4)
    left = {"moved": rng.normal(0, 1, 3000), "ties": rng.integers(0, 5, 3000) * 1.0, "alike": np.arange(3000) % 100 * 1.0,
            "hot": np.where(rng.random(3000) < 0.6, 0.0, rng.normal(0, 1, 3000)), "gone": np.full(3000, np.nan)}
    right = {"moved": rng.normal(0.3, 1.2, 2000), "ties": rng.integers(0, 6, 2000) * 1.0, "alike": np.arange(2000) % 100 * 1.0,
             "hot": np.where(rng.random(2000) < 0.5, 0.0, rng.normal(0, 1, 2000)), "gone": np.ones(2000)}

    def frame(side):
        rows = [tuple(None if np.isnan(x) else float(x) for x in row) for row in zip(*side.values())]
        return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in side))

    found = {r.column_name: r for r in distribution_distances(frame(left), frame(right), list(left)).collect()}
    swapped = {r.column_name: r.ks for r in distribution_distances(frame(right), frame(left), list(left)).collect()}
    assert found["alike"].ks == 0 and found["gone"].ks is None and (found["gone"].left_values, found["gone"].right_values) == (0, 2000)
    for c in ("moved", "ties", "hot"):
        points = np.union1d(left[c], right[c])
        shares = [np.searchsorted(np.sort(side[c]), points, "right") / len(side[c]) for side in (left, right)]
        assert abs(found[c].ks - np.abs(shares[0] - shares[1]).max()) < 1e-12
        assert swapped[c] == found[c].ks
    few = spark.createDataFrame([(1.0,), (2.0,)], "x double"), spark.createDataFrame([(2.0,), (3.0,)], "x double")
    assert distribution_distances(*few, ["x"]).first().ks == 0.5
    assert distribution_distances(few[0].limit(0), few[1].limit(0), ["x"]).first().ks is None


def test_projection_helpers(spark):
    from fraudframe.operators.cleaning import drop_columns, feature_label_frame, project_range

    df = spark.createDataFrame([(1, 2.0, 3.0, 0, "a")], "id int, V1 double, V2 double, Class int, s string")
    assert project_range(df, "V1", "Class").columns == ["V1", "V2", "Class"]
    assert drop_columns(df, ["s", "missing"]).columns == ["id", "V1", "V2", "Class"]
    assert feature_label_frame(df, "id", "Class").columns == ["id", "V1", "V2", "s", "Class"]


def test_quantiles_sort_few_values_however_many_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "GRID", 20)
    monkeypatch.setattr(ordered, "SORTED_VALUES", 300)
    rng, probs = np.random.default_rng(9), [0.0, 0.25, 0.5, 0.99, 1.0]
    for n in (3_000, 30_000):
        groups = {"skewed": rng.lognormal(0, 3, n), "hot": np.where(rng.random(n) < 0.4, 7.0, rng.normal(7, 1, n)),
                  "same": np.full(n, -2.5), None: rng.integers(0, 50, n).astype(float), "few": rng.normal(0, 1, 5)}
        rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("hot", None), ("empty", None)]
        df = spark.createDataFrame(rows, "g string, x double").persist()
        got = {r["g"]: tuple(r)[1:] for r in ordered.exact_quantiles(df, ["g"], "x", probs).collect()}
        assert got.keys() == groups.keys()
        for g, values in groups.items():
            assert np.allclose(got[g], np.quantile(values, probs), rtol=1e-12), g
        for r in ordered.rank_ranges(df, ["g"], "x", probs):
            values = groups[r["g"]]
            assert len(np.unique(values[(values >= r["low"]) & (values <= r["high"])])) <= 450


def test_csv_types_come_from_all_values(spark, tmp_path):
    path = str(tmp_path / "export.csv")
    with open(path, "w") as file:
        file.write('id,zip,age,price,big,empty,note\n1,01234,30.0,2.50,9223372036854775807,NA,"a ""b"", c\nd"\n'
                   '2,99999,,3,5,, x \n-3,10000,41.0,1e-7,7,NaN,1\n')
    df = load_csv(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "zip": "string", "age": "bigint", "price": "double", "big": "bigint",
                               "empty": "string", "note": "string"}
    assert [tuple(r) for r in df.collect()] == [
        (1, "01234", 30, 2.5, 9223372036854775807, None, 'a "b", c\nd'), (2, "99999", None, 3.0, 5, None, " x "),
        (-3, "10000", 41, 1e-7, 7, None, "1")]
    kinds = dict(df.dtypes) | {"id": "double"}
    assert load_csv(spark, path, T.StructType.fromDDL(", ".join(f"{c} {k}" for c, k in kinds.items()))).first().id == 1.0
    with pytest.raises(SchemaMismatch):
        load_csv(spark, path, T.StructType.fromDDL(", ".join(f"{c} {k}" for c, k in (kinds | {"zip": "bigint"}).items())))


def test_loss_cube_customers_stay_spread_over_tasks(spark):
    from fraudframe.plans.profiling import cube_cells

    rows = spark.range(2000).selectExpr(
        "date '2031-01-01' AS day", "'PT' AS merchant_country", "'web' AS channel", "id AS customer_id",
        "string(id) AS transaction_id", "1.0D AS Amount", "0L AS Class", "0L AS is_flagged")
    sizes = (cube_cells(rows, 8).groupBy("is_payment", F.spark_partition_id().alias("task")).count()).collect()
    for kind in (True, False):
        tasks = [r["count"] for r in sizes if r.is_payment == kind]
        assert len(tasks) == 8 and sum(tasks) == 8 * 2000 and max(tasks) < 4000
