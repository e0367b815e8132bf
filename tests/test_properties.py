"""Invariants of the jobs on the shared test tables: brute-force equality, accounting and repeatability."""

import math
from itertools import product

from pyspark.sql import functions as F

from crashlens.operators.recode import emotional_status_rules
from crashlens.plans import crash_cleaning, ingest, integration, neighbours, person_cleaning
from crashlens.plans.crash_cleaning import geo_valid
from crashlens.sources.feeds import current_crashes, current_persons, read_crash_reports
from helpers import rows_of


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_neighbours_equal_brute_force(spark, sf0001):
    kept = geo_valid(current_crashes(spark, sf0001)).select("collision_id", "latitude", "longitude", "borough").collect()
    votes = {(r.collision_id, r.column_name): r for r in neighbours.knn_borough_vote(spark, sf0001).collect()}
    targets = [r for r in kept if r.borough is None]
    assert targets
    for t in targets[:60]:
        ranked = sorted(
            kept, key=lambda c: (round(_haversine(t.latitude, t.longitude, c.latitude, c.longitude), 9), c.collision_id)
        )[:10]
        labels = [c.borough for c in ranked]
        got = votes.get((t.collision_id, "borough"))
        if all(v is None for v in labels):
            assert got is None
            continue
        assert got.neighbour_labels == labels
        counts = {}
        for i, v in enumerate(labels):
            if v is not None:
                n, first = counts.get(v, (0, i))
                counts[v] = (n + 1, first)
        best = min(counts, key=lambda v: (-counts[v][0], counts[v][1]))
        assert got.predicted == best
        assert abs(got.confidence - counts[best][0] / sum(n for n, _ in counts.values())) < 1e-12


def test_tasks_of_the_neighbour_vote_grow_with_the_crashes(spark, sf0001, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_CRASHES", 5, raising=False)
    votes = neighbours.knn_borough_vote(spark, sf0001)
    crashes = votes.select("collision_id").distinct().count()
    assert votes.rdd.getNumPartitions() >= crashes / 5 > 8


def test_join_size_is_sum_of_per_key_products(spark, sf001):
    audit = integration.join_audit(spark, sf001).collect()[0]
    assert integration.join_crashes_persons(spark, sf001).count() == audit.joined_rows


def test_no_mismatch_remains_after_removal(spark, sf001):
    kept = integration.drop_inconsistent_crashes(spark, sf001)
    per_crash = kept.groupBy("collision_id").agg(
        F.count_if(F.col("person_injury") == "Injured").alias("i"),
        F.count_if(F.col("person_injury") == "Killed").alias("k"),
        F.first("number_of_persons_injured").alias("ri"),
        F.first("number_of_persons_killed").alias("rk"),
    )
    assert per_crash.filter(~F.coalesce((F.col("i") == F.col("ri")) & (F.col("k") == F.col("rk")), F.lit(False))).count() == 0


def test_age_draws_do_not_depend_on_partitioning(spark, sf001):
    before = rows_of(person_cleaning.impute_person_age(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(person_cleaning.impute_person_age(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_drawn_ages_follow_the_valid_distribution(spark, sf001):
    df = person_cleaning.impute_person_age(spark, sf001)
    valid = {r[0] for r in df.filter(~F.col("imputed")).select("person_age").distinct().collect()}
    drawn = df.filter(F.col("imputed"))
    assert {r[0] for r in drawn.select("person_age").distinct().collect()} <= valid
    raw = current_persons(spark, sf001).select("unique_id", "person_age")
    kept = raw.join(df, "unique_id").filter(~F.col("imputed"))
    assert kept.filter(raw.person_age != df.person_age).count() == 0


def test_label_draws_keep_known_values(spark, sf001):
    raw = current_persons(spark, sf001).select("unique_id", F.col("ejection").alias("raw"))
    got = person_cleaning.impute_person_labels(spark, sf001).join(raw, "unique_id")
    assert got.filter(F.col("raw").isNotNull() & (F.col("raw") != F.col("ejection"))).count() == 0
    assert got.filter(F.col("ejection").isNull()).count() == 0


def test_retention_accounting_balances(spark, sf001):
    from crashlens.plans import crash_audits

    rules = crash_audits.crash_retention_audit(spark, sf001).orderBy("rule_order").collect()
    total = current_crashes(spark, sf001).count()
    assert sum(r.removed for r in rules) + rules[-1].remaining == total
    assert rules[-1].remaining == crash_cleaning.clean_crash_table(spark, sf001).count()


def test_stage_csv_round_trip_is_exact(spark, sf001):
    original = crash_cleaning.clean_crash_table(spark, sf001)
    back = integration.stage_csv_round_trip(spark, sf001)
    assert back.schema == original.schema
    assert rows_of(back) == rows_of(original)


def test_serving_sample_is_exact_and_repeatable(spark, sf001):
    s = integration.serving_table(spark, sf001)
    a = integration.seeded_sample(s, 500, 42).select("unique_id").collect()
    b = integration.seeded_sample(s.repartition(5), 500, 42).select("unique_id").collect()
    assert len(a) == 500 and sorted(a) == sorted(b)


def test_keyed_merge_equals_current_versions(spark, sf0001):
    merged = ingest.merge_crash_updates(spark, sf0001)
    assert rows_of(merged) == rows_of(current_crashes(spark, sf0001))


def test_quarantine_and_current_cover_every_crash(spark, sf001):
    good = ingest.ingest_crash_reports(spark, sf001).count()
    total = read_crash_reports(spark, sf001).select("collision_id").distinct().count()
    bad = current_crashes(spark, sf001).filter(
        F.col("collision_id").isin([r[0] for r in ingest.validated_crashes(current_crashes(spark, sf001)).filter("reason is not null").select("collision_id").collect()])
    ).count()
    assert good + bad == total


def test_hot_key_join_equals_plain_join(spark):
    from crashlens.operators.joins import hot_keys, join_many_to_one

    # Made-up rows: key 1 holds most of the many side, key 4 has no partner.
    many = spark.createDataFrame([(1, i) for i in range(3000)] + [(k, i) for k in (2, 3, 4) for i in range(3)] + [(None, 0)], "k int, v int")
    one = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "e")], "k int, label string")
    assert hot_keys(many, ["k"], part_rows=500, sampled_share=1.0) == [(1, 6)]
    assert hot_keys(many, ["k"]) == []
    for how, part_rows in product(("inner", "left", "left_semi", "left_anti"), (500, 100_000)):
        got = rows_of(join_many_to_one(many, one, "k", how, part_rows, sampled_share=1.0))
        want = rows_of(many.join(one, "k", how))
        assert got == want, how


def test_removal_accounting_adds_up(spark, sf001):
    crashes = current_crashes(spark, sf001).drop("received_at")
    persons = current_persons(spark, sf001).drop("crash_date", "crash_time", "received_at")
    a = integration.removal_accounting(crashes, persons).collect()[0]
    assert a.kept_rows == integration.drop_inconsistent_crashes(spark, sf001).count()
    assert a.kept_rows + a.removed_rows == integration.join_crashes_persons(spark, sf001).count()


def test_label_draw_shares_follow_group_donors(spark, sf001):
    raw = current_persons(spark, sf001)
    base = raw.withColumn("emotional_status", emotional_status_rules())
    got = person_cleaning.impute_person_labels(spark, sf001).withColumnRenamed("ejection", "filled")
    j = base.select("unique_id", "person_type", "person_injury", "ejection").join(got.select("unique_id", "filled"), "unique_id")
    drawn = j.filter(F.col("ejection").isNull() & F.col("person_type").isNotNull() & F.col("person_injury").isNotNull())
    donors = j.filter(F.col("ejection").isNotNull())
    for g in drawn.groupBy("person_type", "person_injury").count().filter("count >= 1000").collect():
        sel = (F.col("person_type") == g.person_type) & (F.col("person_injury") == g.person_injury)
        d = {r[0]: r[1] for r in donors.filter(sel).groupBy("ejection").count().collect()}
        w = {r[0]: r[1] for r in drawn.filter(sel).groupBy("filled").count().collect()}
        dn, wn = sum(d.values()), sum(w.values())
        for v in set(d) | set(w):
            assert abs(d.get(v, 0) / dn - w.get(v, 0) / wn) <= 0.02, (g, v)


def test_age_draw_shares_follow_valid_ages(spark, data_root):
    import os

    sf01 = os.path.join(data_root, "sf0.1")
    df = person_cleaning.impute_person_age(spark, sf01)
    valid = {r[0]: r[1] for r in df.filter(~F.col("imputed")).groupBy("person_age").count().collect()}
    drawn = {r[0]: r[1] for r in df.filter(F.col("imputed")).groupBy("person_age").count().collect()}
    vn, dn = sum(valid.values()), sum(drawn.values())
    assert dn >= 10_000
    for age in set(valid) | set(drawn):
        assert abs(valid.get(age, 0) / vn - drawn.get(age, 0) / dn) <= 0.01, age
