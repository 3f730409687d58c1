"""Removal of shared lines against plain Python and SQL.  All texts are made up for the tests."""

import os
import random

import duckdb
import pytest

from chatdigest.llm import lines


def plain(rows):
    """(id, kept text, lines, dropped lines) for rows of (id, text)."""
    holders = {}

    def keys(text):
        for line in (text or "").split("\n"):
            key = line.strip(lines.WHITE_SPACE)
            yield line, "".join(c.lower() if c.isascii() else c for c in key)

    for row, (i, text) in enumerate(rows):
        for _, key in keys(text):
            if len(key) >= 20:
                holders.setdefault(key, {})[row] = -1 if i is None else i
    out = []
    for i, text in rows:
        own = -1 if i is None else i
        kept = [line for line, key in keys(text)
                if len(holders.get(key, ())) < 3 or max(holders[key].values()) == own]
        n = len((text or "").split("\n"))
        out.append((i, "\n".join(kept), n, n - len(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_shared_lines_stay_in_the_largest_id_only(spark, batches):
    rng = random.Random(3)
    shared = [f"Shared line number {i} of the site É" for i in range(12)]
    odd = [None, "", "\n", "\n\n", "short\nshort", f"\x0b {shared[0].upper()} \r", "é" * 20, " " * 30, "$1\\n" * 9]
    rows = list(enumerate(odd)) + [(i, "é" * 20) for i in (20, 21)]
    for i in range(30, 90):
        own = [f"Only document {i} has line {j}" for j in range(rng.randint(0, 3))]
        text = own + [rng.choice(["", "  "]) + s for s in rng.choices(shared, k=rng.randint(0, 6))] + [shared[1]] * 2
        rng.shuffle(text)
        rows.append((i, "\n".join(text)))
    rows += [rows[-1], (rows[-1][0], shared[3]), (None, shared[3]), (None, f"{shared[3]}\nx")]
    table = spark.createDataFrame([(*r, "x", 5, 6) for r in rows], "id long, text string, lost string, h1 int, n_lines int")
    found = lines.drop_repeated_lines(table, "id", batches=batches)
    assert found.columns == ["id", "text", "lost", "h1", "n_lines", "n_dropped"]
    got = [(r.id, r.text, r.n_lines, r.n_dropped) for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)
    assert lines.drop_repeated_lines(table.limit(0), "id", batches=batches).count() == 0


def test_runs_are_compacted_and_merged_without_a_shuffle(spark, tmp_path):
    runs = lines.LineRuns(spark, str(tmp_path), runs_per_level=2)
    sizes = []
    for batch in range(7):
        numbers = spark.range(batch * 10, batch * 10 + 15).selectExpr("id AS h1", "-id AS h2", f"{batch} AS keeper")
        runs.add(numbers)
        sizes.append([len(level) for level in runs.levels])
    assert sizes[-1] == [1, 1, 1] and sizes[3] == [0, 0, 1]
    rows = [r for run in runs.runs() for r in spark.table(run).collect()]
    assert {r.h1: r.keeper for r in rows} == {i: max(0, (i - 5) // 10) for i in range(75)} and len(rows) == 75
    plan = runs.unseen(spark.range(99).selectExpr("id AS h1", "-id AS h2"))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange") == 1 and plan.toString().count("SortMergeJoin") == 3
    runs.close()


def test_query_equals_the_statement(spark, sf001):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{os.path.join(sf001, 'documents.parquet')}'")
        expected = sorted(db.execute(lines.repeated_lines_sql()).fetchall())
    assert sorted(tuple(r) for r in lines.documents_without_repeated_lines(spark, sf001).collect()) == expected
    assert any(row[2] for row in expected)
