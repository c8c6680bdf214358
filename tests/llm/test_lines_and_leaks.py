"""Boilerplate lines and benchmark leaks on small made-up corpora."""

from __future__ import annotations

import random

import pytest

from hearth.llm.decontamination import benchmark_matches
from hearth.llm.line_templates import drop_recurring_lines


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_templates_go_and_copies_stay(spark):
    rng = random.Random(2)
    rows = [(i, f"{words(rng, 12)}\nPosted by {words(rng, 1)} on 2024-01-{i}\n{words(rng, 9)}", "x") for i in range(30)]
    copied = f"{words(rng, 12)}\n{words(rng, 12)}\nPosted by hand on 7"
    rows += [(100 + i, copied, "x") for i in range(40)] + [(200, None, "x"), (201, "", "x"), (201, "", "x"), (202, "Posted by me on 3", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = {r["doc_id"]: r for r in drop_recurring_lines(spark, df).collect()}
    for i, text, _ in rows:
        kept = None if text is None else "\n".join(line for line in text.split("\n") if not line.startswith("Posted by"))
        assert got[i]["text"] == kept
    assert drop_recurring_lines(spark, df).count() == len(rows)
    assert drop_recurring_lines(spark, df.where("false")).count() == 0


def test_short_lines(spark):
    rng = random.Random(9)
    rows = [(i, f"{words(rng, 12)}\n  Read more\n}}\n\n{words(rng, 1)} {words(rng, 1)}\n{words(rng, 9)}") for i in range(30)]
    got = dict(drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got == {i: text.replace("  Read more\n", "") for i, text in rows}


def test_exact_and_edited_leaks(spark):
    rng = random.Random(4)
    items = [(i, words(rng, 30)) for i in range(5)] + [(8, None), (9, "two words")]
    edited = items[1][1].split()
    edited[5], edited[17] = "changed", "also"
    del edited[24]
    rows = [(1, f"{words(rng, 50)} {items[0][1].upper()}. {words(rng, 50)}"), (2, " ".join(edited)), (3, words(rng, 200)), (4, None), (5, ""), (6, "two words"), (7, items[0][1] + " " + items[2][1])]
    rows.append((10, " ".join(items[3][1].split()[:6])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in benchmark_matches(docs, bench).collect()}
    assert set(got) == {(1, 0), (2, 1), (7, 0), (7, 2)}
    assert got[1, 0] == 1.0 and 0.7 < got[2, 1] < 1
    assert benchmark_matches(docs, bench.where("false")).count() == 0
    assert benchmark_matches(docs.where("false"), bench).count() == 0


def test_leaks_with_every_sixth_word_changed(spark):
    rng = random.Random(5)
    item = words(rng, 40)
    edited = [w if i % 6 != 5 else "changed" for i, w in enumerate(item.split())]
    parted = item.split()
    parted[20:20] = words(rng, 17).split()
    rows = [(1, f"{words(rng, 60)} {' '.join(edited)} {words(rng, 60)}"), (2, " ".join(parted)), (3, words(rng, 90))]
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    exact = [(i, item) for i in range(10, 13)]  # whole copies make the changed places no rarer for the edited one
    for more in ([], exact):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string")
        got = {r["doc_id"]: round(r["similarity"], 3) for r in benchmark_matches(docs, bench).collect()}
        assert got == {1: 0.7, 2: 0.575} | {i: 1.0 for i, _ in more}


def left(spark, rows: list[tuple[int, str]]) -> dict[int, str]:
    return {r["doc_id"]: r["text"] for r in drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_templates_with_common_field_values_go_at_every_size(spark):
    rng = random.Random(6)
    names, sections = words(rng, 20).split(), words(rng, 20).split()
    for n in (200, 2000, 20000):
        own = [f"{words(rng, 8)}\n{words(rng, 8)}" for _ in range(n)]
        rows = [(i, f"{text}\nThis was posted by {rng.choice(names)} in {rng.choice(sections)}") for i, text in enumerate(own)]
        assert left(spark, rows) == dict(enumerate(own))


def with_passages(both: bool) -> tuple[list[tuple[int, str]], dict[int, str]]:
    """Pages with a notice, eight with a rarer passage (and the notice, if ``both``), and copies; then what should be left."""
    rng = random.Random(7)
    notice, rare = words(rng, 200), words(rng, 30)
    own = [f"2024-01-{i} 10:{i} {words(rng, 12)}\n{words(rng, 9)}" for i in range(60)]
    rows = [(i, text + f"\n{notice}" * (both or i >= 8) + f"\n{rare}" * (i < 8)) for i, text in enumerate(own)]
    copied = f"{words(rng, 40)}\n{words(rng, 15)}\n{words(rng, 20)}"
    return rows + [(100 + i, copied) for i in range(30)], dict(enumerate(own)) | {100 + i: copied for i in range(30)}


def test_shared_passages_go_even_as_the_longest_line(spark):
    rows, wanted = with_passages(both=False)
    assert left(spark, rows) == wanted


@pytest.mark.xfail(strict=True, reason="pages that share a second passage still look like edited copies")
def test_rare_passages_beside_a_common_one_go(spark):
    rows, wanted = with_passages(both=True)
    assert left(spark, rows) == wanted
