"""Counts and statistics over whole corpora, against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from lakeloom.llm import collocations, contamination, queries
from tests.conftest import write_tables
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, no_documents, odd_documents, prose


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- benchmark passages

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_hits(text: str | None, items: list[tuple[int, str | None]], window: int = 10) -> tuple[int, int, list[int]]:
    words, hit, found = ITEM_WORD.findall(ascii_lower(text)), set(), set()
    for item, passage in items:
        own = ITEM_WORD.findall(ascii_lower(passage))
        size = min(window, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_passages_match_brute_force(spark):
    passages = [prose(s, 25) for s in (50, 51, 52)]
    short = ["ΟΔΟΣ'Α Straße", "one", "two words", "Ünï 42 x9 a b c d e f"]
    items = [(i, t) for i, t in enumerate([*passages, *short, None, "", " .,! ", passages[0]])] + [(0, passages[0])]
    words = passages[1].split()
    texts = [
        *ODD_TEXTS, prose(1), passages[0].upper(), f"{prose(2)} {passages[0]} {prose(3)} {passages[1]}", " ".join(words[:9]),
        " ".join(words[:10]), "x " + "--".join(words[5:16]), " ".join(words[:9] + ["other"] + words[10:]), "a " + short[0].lower(),
        f"see {short[3]}, {short[3]}", passages[2].replace("\n", " \n\n"),
    ]
    table = spark.createDataFrame([(i, t, 7) for i, t in items] + [(None, prose(1), 7)], "item_id BIGINT, text STRING, doc_id INT")
    got = {r["doc_id"]: r for r in contamination.find_contamination(documents(spark, texts), table).collect()}
    for i, text in enumerate(texts):
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == slow_hits(text, items), text
    assert sum(r["n_hit"] > 10 for r in got.values()) > 4


@pytest.mark.parametrize("window,gram", [(3, 2), (5, 5), (6, 1), (13, 4)])
def test_every_shared_window_is_found(spark, window, gram):
    draw = random.Random(window)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randrange(40))) for _ in range(30)]
    items = [(i, " ".join(draw.choice("abc") for _ in range(draw.randrange(1, 20)))) for i in range(12)]
    table = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = contamination.find_contamination(documents(spark, texts), table, window=window, gram=gram)
    for row in found.collect():
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == slow_hits(texts[row["doc_id"]], items, window)


def test_passages_of_odd_tables(spark):
    items = spark.createDataFrame([(1, "one"), (2, None)], "item_id BIGINT, text STRING")
    odd = odd_documents(spark)
    assert contamination.find_contamination(odd, items).count() == odd.count()
    assert contamination.find_contamination(no_documents(spark), items).count() == 0
    assert contamination.find_contamination(odd, items.limit(0)).where("n_hit > 0 OR size(item_ids) > 0").count() == 0


# ---------------------------------------------------------------- collocations


def slow_collocations(rows: list[tuple[str | None, str | None]], min_count: int, best: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for longer, f in frequent.items():
            inner = [longer[i : i + n] for n in range(2, len(longer)) for i in range(len(longer) - n + 1)]
            covered.update(p for p in inner if 100 * f >= 80 * own[p])
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (l, r) = min((2000000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        total = sum(a for p, a in own.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return result


def test_collocations_match_brute_force(spark, monkeypatch):
    texts = [*ODD_TEXTS, *[prose(i, 900) for i in range(6)], "New York, new york! NEW\tYORK " * 40, "ÀB àb\x00c é. " * 9, "a b c d e " * 50]
    langs = [None, "en", "fr"]
    rows = [(t, langs[i % 3]) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, lang, "x", 7) for i, (t, lang) in enumerate(rows)], "doc_id BIGINT, text STRING, lang STRING, phrase STRING, count INT")
    for seed in ("whole", "cut"):
        if seed == "cut":
            # Many small automata and ranges.
            monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
            monkeypatch.setattr(collocations, "RANGE_WORDS", 200)
            monkeypatch.setattr(collocations, "_CHUNK", 300)
        found = collocations.mine_collocations(table.repartition(5), min_count=5, best=40)
        assert {tuple(r) for r in found.collect()} == slow_collocations(rows, 5, 40)


def test_collocations_of_odd_tables(spark):
    assert collocations.mine_collocations(no_documents(spark)).count() == 0
    assert collocations.mine_collocations(odd_documents(spark)).where("phrase = 'long text long text'").count() == 1


# ---------------------------------------------------------------- filters


def slow_effects(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    smallest: dict[str, int] = {}
    for doc_id, text, _ in docs:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    failed = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": smallest[text] < doc_id,
        }
        failed.append((lang or "", {f for f, x in checks.items() if x}, *labels.get(doc_id, (0, 0))))
    found, shapley = {}, Counter()
    for part in {f[0] for f in failed}:
        own = [f[1:] for f in failed if f[0] == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                before = set(order[:step])
                removed = [f for f in own if name in f[0] and not f[0] & before]
                shapley[part, name] += len(removed)
                found[part, "".join(order), step + 1] = (
                    sum(not f[0] & (before | {name}) for f in own), len(removed), sum(name in f[0] and bool(f[0] & before) for f in own),
                    sum(f[0] == {name} for f in own), sum(f[1] == 1 for f in removed), sum(f[2] == 1 for f in removed),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_filter_effects_match_brute_force(spark, tmp_path):
    draw = random.Random(5)
    texts = [*ODD_TEXTS, *[prose(i, draw.choice([50, 150])) for i in range(8)], "A B C " * 50, "50 % & more", " ".join(f"w{i}" for i in range(120))]
    docs = [(i, draw.choice(texts), draw.choice(["en", "fr", None])) for i in draw.sample(range(1000), 90)]
    labels = {i: (draw.randrange(2), draw.randrange(2)) for i, _, _ in docs if draw.random() < 0.5}
    folder = write_tables(spark, tmp_path, {"labels": ([(i, *x) for i, x in labels.items()], "doc_id BIGINT, quality INT, toxic INT")})
    # Several files in no order of ids, so that smaller ids arrive later.
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING").repartition(6).write.parquet(f"{folder}/documents.parquet")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in queries.filter_interactions(spark, str(folder)).collect()}
    assert got == slow_effects(docs, labels)


def test_filter_effects_of_odd_tables(spark, tmp_path):
    for name, table in (("odd", odd_documents(spark)), ("none", no_documents(spark))):
        write_tables(spark, tmp_path / name, {"labels": ([(1, None, 1), (1, 1, None)], "doc_id BIGINT, quality INT, toxic INT")})
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
    odd = queries.filter_interactions(spark, str(tmp_path / "odd"))
    first = odd.where("filter_order = 'ABCDE' AND step = 1").selectExpr("sum(kept + removed)").first()[0]
    assert first == odd_documents(spark).count()
    assert queries.filter_interactions(spark, str(tmp_path / "none")).count() == 0


# ---------------------------------------------------------------- columns of the query


def test_benchmark_query_lists_items_as_text(spark, tmp_path):
    passage = prose(60, 30)
    rows = [(i, passage, "en", "x", *[None] * 9) for i in range(1)]
    folder = write_tables(spark, tmp_path, {
        "documents": (rows, SCHEMA), "benchmark": ([(10, passage), (9, passage), (3, "other")], "item_id BIGINT, text STRING"),
    })
    row = queries.benchmark_passages(spark, str(folder)).first()
    assert tuple(row) == (0, 30, 30, 2, hashlib.sha256(b"10,9").hexdigest(), True)
