"""Current-store resolution on small store documents built here."""

import datetime as dt
import json

from ratewise.operators.stores import serve_recommendation_lookups, store_version_diff
from ratewise.sources.store import current_store, lookup_user, read_store_documents, write_store_documents

T1, T2, T3 = (dt.datetime(2026, 5, 15, h) for h in (1, 2, 3))


def docs(spark, rows):
    return spark.createDataFrame(rows, "path string, written_at timestamp_ntz, body string")


def body(*pairs):
    # Made-up store body: JSON object text, written by hand so keys may repeat.
    return "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"


def test_current_store_rules(spark):
    d = docs(
        spark,
        [
            ("a.json", T1, body(("u1", ["old"]), ("u9", ["gone"]))),
            ("a.json", T2, body(("u1", ["p1"]), ("u2", ["x"]), ("u2", ["p2", "p3"]), ("u3", []))),
            ("b.json", T2, body(("u1", ["from b"]))),
            ("c.json", T1, body(("u4", ["p4"]), ("u1", ["older file"]))),
        ],
    )
    got = {r["user_id"]: r["recommendations"] for r in current_store(d).collect()}
    assert got == {"u1": ["from b"], "u2": ["p2", "p3"], "u3": [], "u4": ["p4"]}
    assert lookup_user(current_store(d), "u3").first()["recommendations"] == []
    assert lookup_user(current_store(d), "U3").count() == 0
    assert lookup_user(current_store(d), "u9").count() == 0


def test_version_diff(spark):
    d = docs(
        spark,
        [
            ("a.json", T1, body(("u1", ["p1", "p2"]), ("u2", ["p1"]), ("u3", ["p3"]))),
            ("a.json", T2, body(("u1", ["p2", "p1"]), ("u2", ["p1"]), ("u4", ["p4"]))),
            ("a.json", T3, body(("u1", ["p1", "p2"]), ("u2", ["p1"]), ("u5", ["p5"]))),
            ("b.json", T1, body(("u1", ["p1"]))),
        ],
    )
    got = {(r["path"], r["user_id"]): r["change"] for r in store_version_diff(d).collect()}
    assert got == {("a.json", "u1"): "changed", ("a.json", "u2"): "same",
                   ("a.json", "u4"): "removed", ("a.json", "u5"): "added"}


def test_null_lists_count_as_listed(spark):
    """Users whose list is null in one version are listed there all the same."""
    docs = [("f", 1, '{"a": null, "b": ["p"], "c": null}'), ("f", 2, '{"a": ["p"], "b": null, "c": null, "d": null, "d": ["q"]}')]
    frame = spark.createDataFrame(docs, "path string, written_at int, body string")
    got = {r.user_id: r.change for r in store_version_diff(frame).collect()}
    assert got == {"a": "changed", "b": "changed", "c": "same", "d": "added"}


def test_documents_come_back_and_replace_older_ones(spark, tmp_path):
    users = ["", " a", "A", "a", 'q"uote', "back\\slash", "line\nbreak", "é", "𝒳", "\uffff"] + [f"u{i}" for i in range(21)]
    lists = {u: [None, [], ["p", "é\"", "p"]][i % 3] for i, u in enumerate(users)}
    store = spark.createDataFrame(list(lists.items()), "user_id string, recommendations array<string>")
    path = str(tmp_path / "documents")
    for most in (2, 7):
        write_store_documents(store.repartition(3), path, most_users=most)
        got = {r.user_id: (r.document, r.recommendations) for r in read_store_documents(spark, path).collect()}
        order = sorted(users, key=lambda u: u.encode())
        assert got == {u: (i // most, lists[u]) for i, u in enumerate(order)}
        assert len(list((tmp_path / "documents").glob("document=*/part-*"))) == -(-len(users) // most)
    write_store_documents(store.limit(0), path)
    assert read_store_documents(spark, path).count() == 0
