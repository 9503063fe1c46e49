"""The sieve keeps every known key and drops most others."""

from gridcover.llm.sieve import sieve, sifted


def test_every_known_key_stays_and_most_others_go(spark):
    rows = spark.range(-5000, 5000).union(spark.sql("SELECT CAST(NULL AS bigint)"))
    known = spark.range(-5000, 5000, 7)
    kept = sifted(rows, "id", sieve(known, "id"))
    assert known.join(kept, "id", "left_anti").count() == 0
    assert known.count() <= kept.count() < 1.1 * known.count()
    assert sifted(rows, "id", sieve(known.limit(0), "id")).count() == 0
