"""Manifest, divergence audit and sharding against brute-force versions. All texts in here are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from macroseries.llm import divergence, manifest, sharding
from macroseries.operators.numbering import numbered

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ("tree", "position", "digest", "row", "shard", "term", "n", "rank", "value", "size")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    words = ["Alpha", "beta", "gämma", "delta", "Éclat", "zeta's", "eta-theta", "42", "\x1f", "日本"]
    rows = []
    for k in range(900):
        text = " ".join(rng.choices(words, range(1, 11), k=rng.randint(0, 12))) + rng.choice(("", "\n", "\nend\n"))
        source = "big" if k % 3 else ("a", "b", None, "", "lone", "é")[0 if k > 880 else k % 4 if k != 33 else 4]
        rows.append((k * 7 % 900, text if k % 50 else None, ("en", "fr", None)[k % 7 % 3], source, None if k % 11 == 0 else k))
    rows += [(5000, "x " * 200_000, "en", "solo", 1), (5001, "", "xx", "solo", 1)]
    return spark.createDataFrame(rows, SCHEMA).select("*", *(F.lit(7).alias(c) for c in EXTRA)).repartition(5).cache()


@pytest.fixture(scope="module")
def repeated(spark):
    rows = [(1, "one", "en", "a", 0)] * 4 + [(1, "two", "en", "a", 0)] + [(None, None, None, None, None)] * 3
    return spark.createDataFrame(rows, SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and per leaf all siblings in one string."""
    level, under, proofs = leaves, [[k] for k in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += "".join(level[j] for j in run if j != k)
        level, under = [sha("".join(level[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_matches_trees_built_node_by_node(docs, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    by_source = defaultdict(list)
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        by_source[row["source"]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf_of(r) for r in by_source[s]]) for s in sources}
    root, above = tree_of([trees[s][0] for s in sources])
    want = {r["doc_id"]: (leaf_of(r), trees[s][0], root, trees[s][1][k] + above[j])
            for j, s in enumerate(sources) for k, r in enumerate(by_source[s])}
    changed = manifest.leaf_digest(text=F.concat("text", F.lit("!")))
    got = (manifest.manifest(docs, changed=changed)
           .withColumn("same", manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root"))
           .withColumn("broken", manifest.folded(F.col("changed"), F.col("proof")) == F.col("root")).collect())
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], "".join(s["left"] + s["right"] for s in r["proof"]))
            for r in got} == want
    assert len(got) == len(want) and all(r["same"] for r in got)
    nulls = {r["doc_id"] for r in docs.where("text IS NULL").collect()}
    assert {r["doc_id"] for r in got if r["broken"]} == nulls


def test_manifest_of_repeated_rows_and_of_nothing(repeated):
    got = manifest.manifest(repeated).collect()
    leaves = sorted(leaf_of(r) for r in repeated.where("source = 'a'").collect())
    empty = leaf_of(repeated.where("doc_id IS NULL").first())
    root, _ = tree_of([tree_of([empty] * 3)[0], tree_of(leaves)[0]])
    assert len(got) == 8 and {r["root"] for r in got} == {root}
    assert manifest.manifest(repeated.where("false")).count() == 0


def brute_audit(rows, min_docs, top):
    found, whole, have = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"] or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        lang = r["lang"] or ""
        found[lang, r["source"] or ""].update(terms)
        whole[lang].update(terms)
        have[lang].update(set(terms))
    out = set()

    def prices(counts, kept):
        total = sum(counts[t] for t in kept) + 5 * len(kept)
        return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

    for (lang, source), counts in found.items():
        kept = [t for t, n in have[lang].items() if n >= min_docs]
        p, q = prices(counts, kept), prices(whole[lang], kept)
        pair = [(o, sum(abs(p[t] - x) for t, x in prices(c, kept).items())) for (other, o), c in found.items()
                if other == lang and o != source]
        own = [(t, p[t] - q[t]) for t in kept if counts[t] and p[t] > q[t]]
        for part, items, most in (("pair", pair, None), ("term", own, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            out |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("terms, sources, held", [(4096, 32, 300_000), (3, 2, 5)])
def test_divergence_matches_a_term_by_term_comparison(docs, monkeypatch, terms, sources, held):
    for name, value in (("BLOCK_TERMS", terms), ("PRODUCT_TERMS", min(terms, 2)), ("BLOCK_SOURCES", sources), ("HELD_TERMS", held)):
        monkeypatch.setattr(divergence, name, value)
    for min_docs, top in ((30, 3), (1, 50)):
        got = [tuple(r) for r in divergence.audit(docs, min_docs, top).collect()]
        want = brute_audit(docs.collect(), min_docs, top)
        assert set(got) == want and len(got) == len(want)


def test_divergence_of_repeated_rows_and_of_nothing(repeated):
    assert {tuple(r) for r in divergence.audit(repeated, 4).collect()} == brute_audit(repeated.collect(), 4, 50)
    assert divergence.audit(repeated.where("false")).count() == 0


def test_prices_are_exact_beyond_64_bits(spark):
    n, total = 7 * 10 ** 14 + 3, 9 * 10 ** 17 + 1
    got = spark.range(1).select(divergence.price(F.lit(n), F.lit(total))).first()[0]
    assert got == 1 + 10 ** 9 * (n + 5) // total


def test_shards_are_gapless_and_describe_their_documents(docs):
    got = sharding.shard_documents(docs).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = {(r["doc_id"], r["slot"]) for r in sharding.shard_documents(docs.repartition(2)).collect()}
    assert again == {(r["doc_id"], r["slot"]) for r in got}


def test_appended_shards_take_their_share_and_move_nothing_else(spark):
    keys, most = spark.range(4000), 90
    rows = keys.select(*(sharding.jump_shard(F.col("id"), n).alias(str(n)) for n in (1, 2, 3, 8, 9, most))).collect()
    for r in rows:
        assert r["1"] == 0 and r["2"] in (r["1"], 1) and r["3"] in (r["2"], 2) and r["9"] in (r["8"], 8)
        assert r[str(most)] == r["9"] or 9 <= r[str(most)] < most
    for n in (8, 9):
        shares = Counter(r[str(n)] for r in rows)
        assert all(abs(shares[k] - 4000 / n) < 100 for k in range(n))


def test_shards_of_repeated_rows_and_of_nothing(repeated):
    got = sharding.shard_documents(repeated).collect()
    assert len({(r["shard"], r["slot"]) for r in got}) == 8 and len({r["shard"] for r in got if r["doc_id"] == 1}) == 1
    assert sharding.shard_documents(repeated.where("false")).count() == 0


def test_rows_of_one_large_group_are_numbered_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).selectExpr("id", "CASE WHEN id % 10 < 8 THEN 'a' WHEN id % 10 = 8 THEN 'b' ELSE 'c' END AS g",
                                            "-id AS o")
        got = numbered(rows, "g", ["o"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in "abc":
        own = sorted((r["o"], r["position"], r["group_size"]) for r in got if r["g"] == g)
        assert [x[1:] for x in own] == [(k, len(own)) for k in range(len(own))]
