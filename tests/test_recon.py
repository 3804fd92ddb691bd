"""Reconciliation on a small pair of harbour registers."""

import pytest

from parityflow.operators import recon

SCHEMA = "port string, berth string, tonnage bigint, flag string"
SAME = [("Oslo", "N1", 120, "red"), ("Oslo", "N2", 80, None), ("Bergen", None, 45, "blue")]
A = SAME + [
    ("Turku", "S4", 300, "red"),
    ("Turku", "S5", 10, "blue"),
    ("Riga", "W1", 77, "red"),
    ("Gdynia", "E2", 5, None),
    ("Gdynia", "E3", 6, "red"),
]
B = SAME + [
    ("Turku", "S4", 310, "red"),
    ("Turku", "S5", 10, None),
    ("Riga", "W1", 78, "blue"),
    ("Kiel", "K1", 9, "blue"),
    SAME[1],  # an exact copy counts once
]
KEYS, VALUES = ["port", "berth"], ["tonnage", "flag"]


@pytest.fixture(scope="module")
def pair(spark):
    return spark.createDataFrame(A, SCHEMA), spark.createDataFrame(B, SCHEMA)


def counts(df):
    return {r["status"]: r["count"] for r in recon.recon_summary(df).collect()}


def test_hash_compare_counts_each_status(pair):
    a, b = pair
    assert counts(recon.hash_compare(a, b, KEYS, VALUES)) == {
        "MATCH": 3, "MISMATCH": 3, "MISSING IN B": 2, "ROGUE IN B": 1,
    }


def test_plain_key_equality_splits_null_keys(pair):
    a, b = pair
    assert counts(recon.hash_compare(a, b, KEYS, VALUES, null_safe_keys=False)) == {
        "MATCH": 2, "MISMATCH": 3, "MISSING IN B": 3, "ROGUE IN B": 2,
    }


def test_column_compare_names_the_differing_column(pair):
    a, b = pair
    rows = {r["berth"]: r for r in recon.column_compare(a, b, KEYS, VALUES).collect()}
    of = lambda berth: (rows[berth]["tonnage_status"], rows[berth]["flag_status"])
    assert of("S4") == ("MISMATCH", "MATCH") and of("S5") == ("MATCH", "MISMATCH")
    assert of("W1") == ("MISMATCH", "MISMATCH")
    assert of("N2")[1] == "MATCH"  # NULL equals NULL
    assert rows[None]["port_status"] == "MATCH"
    assert of("E2")[0] == "MISSING IN B" and rows["E2"]["tonnage_b"] is None
    assert of("K1")[1] == "ROGUE IN B"


def test_both_methods_agree(pair):
    a, b = pair
    check = recon.cross_check(recon.hash_compare(a, b, KEYS, VALUES), recon.column_compare(a, b, KEYS, VALUES), KEYS, VALUES)
    assert all(r["agrees"] for r in check.collect())


def test_laws_self_and_swap(pair):
    a, b = pair
    assert counts(recon.hash_compare(a, a, KEYS, VALUES)) == {"MATCH": 8}
    swapped = counts(recon.hash_compare(b, a, KEYS, VALUES))
    assert swapped["MISSING IN B"] == 1 and swapped["ROGUE IN B"] == 2


def test_empty_string_differs_from_null(spark):
    a = spark.createDataFrame([("k", "")], "k string, v string")
    b = spark.createDataFrame([("k", None)], "k string, v string")
    assert counts(recon.hash_compare(a, b, ["k"], ["v"])) == {"MISMATCH": 1}


def test_fingerprint_text(spark):
    import hashlib

    df = spark.createDataFrame([(7, None, "x|y")], "k bigint, a string, b string")
    got = recon.row_fingerprint(df, ["k", "a", "b"]).collect()[0]["row_hash"]
    assert got == hashlib.md5("7|__NULL__|x|y".encode()).hexdigest()


def test_duplicate_keys_and_report(spark, pair):
    a, b = pair
    dup = recon.duplicate_keys({"A": a, "B": b}, KEYS).collect()
    assert [(r["side"], r["port"], r["row_count"], r["distinct_rows"]) for r in dup] == [("B", "Oslo", 2, 1)]
    report = recon.recon_report({"berths": (a, b, KEYS, VALUES)}).collect()[0]
    assert (report["match"], report["mismatch"], report["missing_in_b"], report["rogue_in_b"]) == (3, 3, 2, 1)


def test_mismatch_counts_cover_every_column(pair):
    a, b = pair
    m = {r["column_name"]: r["mismatches"] for r in recon.column_mismatch_counts(recon.column_compare(a, b, KEYS, VALUES), VALUES).collect()}
    assert m == {"tonnage": 2, "flag": 2}


def test_length_prefixed_fingerprint_separates_ambiguous_rows(spark):
    # Two rows that join to the same plain text: "a|b" + "c" and "a" + "b|c".
    a = spark.createDataFrame([("k", "a|b", "c")], "k string, x string, y string")
    b = spark.createDataFrame([("k", "a", "b|c")], "k string, x string, y string")
    assert counts(recon.hash_compare(a, b, ["k"], ["x", "y"])) == {"MATCH": 1}
    assert counts(recon.hash_compare(a, b, ["k"], ["x", "y"], length_prefixed=True)) == {"MISMATCH": 1}
    n1 = spark.createDataFrame([("k", None)], "k string, x string")
    n2 = spark.createDataFrame([("k", "__NULL__")], "k string, x string")
    assert counts(recon.hash_compare(n1, n2, ["k"], ["x"], length_prefixed=True)) == {"MISMATCH": 1}


def test_empty_as_null(spark):
    a = spark.createDataFrame([("k", "")], "k string, v string")
    b = spark.createDataFrame([("k", None)], "k string, v string")
    assert counts(recon.hash_compare(a, b, ["k"], ["v"], empty_as_null=True)) == {"MATCH": 1}
