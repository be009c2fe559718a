"""Corpus operations against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import decontamination, fingerprints, line_dedup, similarity, tables
from flowlens.llm.decontamination import contamination
from flowlens.llm.license_templates import TEMPLATES
from flowlens.llm.licenses import license_notices
from flowlens.llm.line_dedup import without_shared_lines
from flowlens.llm.packing import pack_documents
from flowlens.llm.quality import document_quality
from flowlens.llm.sharding import interleaved_shards
from flowlens.llm.similarity import near_duplicates
from flowlens.llm.tables import concluded, saved
from flowlens.llm.token_files import ids_crc32, read_token_files, write_token_files
from flowlens.llm.tokens import encoder, tokenizer_file
from flowlens.llm.toxicity import fit, toxicity
from flowlens.sources.writers import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, line string"


def _prose(rng: random.Random, n: int) -> str:
    """Made-up prose for the tests."""
    words = [rng.choice(["and", "of", "Tree", "road", "été", "x1"]) + rng.choice("abcdefghij") for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", " ", "\n", ", ", "  "]) for w in words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    shared = "A line that many documents hold, with over forty characters."
    rows: list = [(i, _prose(rng, rng.choice([1, 3, 12, 60, 200]))) for i in range(60)]
    rows += [(60 + i, f"{rows[i][1]}\n  {shared.upper() if i % 2 else shared}\t\n{shared}") for i in range(12)]
    long = _prose(rng, 9000)
    rows += [(80, long), (81, long), (82, long + " changed at the end"), (83, ""), (84, None), (85, "\n"), (86, " a  b ")]
    rows += [(87, "x <|endoftext|> y")]  # made up, with the mark of an encoder
    for i in range(12):  # copies of one text, each changed elsewhere
        words = rows[59][1].split() + long.split()[:200]
        words[17 * i + 3] = f"new{i}"
        rows.append((90 + i, " ".join(words)))
    return rows + [(5, rows[5][1]), (5, rows[5][1])]  # repeated rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_encoder_gives_the_ids_of_whole_texts(texts):
    import pyarrow as pa

    odd = ["a\x1cb c", "\ta b\n", "it's 's x's", "x \n\n y", "a\x01b  c", "<|endoftext|> z", "é'á", "a\nb\nc  \nd"]
    # Made-up texts with the encoders' own marks.
    odd += ["x <|endoftext|> y", "a  <|endoftext|>\n\nb<|startoftext|>C", "<|endoftext|><|endoftext|>", "<|ENDOFTEXT|> <|endoftext |>", "<|<|endoftext|>"]
    found = [t for _, t in texts] + odd
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, lengths = encoder(tokenizer_file(name)).encode(pa.array(found))
        whole = Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in found], add_special_tokens=False)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [e.ids for e in whole]


def test_token_files_hold_all_ids_in_order(spark, documents, texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_files(documents, str(tmp_path / "orc"), path, end_id=0)
    rows = sorted(read_token_files(spark, str(tmp_path / "orc")).withColumn("crc", ids_crc32("tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(i for i, _ in texts)
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows])[:-1])
    whole = Tokenizer.from_file(path)
    known = {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts}
    assert all(r.tokens == known[r.doc_id] and r.crc == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows)


def test_packing_places_every_id_once(documents, texts):
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(documents, path, end_id=2, length=256, windows=4, slack=8).collect()
    sequences, ids = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id].append((r.start, r.tokens))
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == list(np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1])
    tokenizer = Tokenizer.from_file(path)
    filled = [sum(n for _, n in p) for p in sequences.values()]
    assert max(filled) <= 256 and sorted(filled)[1] >= 256 - 8
    for i, t in texts:
        if i != 5:  # its rows are repeated
            whole = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
            assert b"".join(b for _, b in sorted(ids[i])) == np.array(whole, "<u4").tobytes()


def test_shared_lines_stay_in_the_last_document_only(documents, texts):
    def key(line: str) -> str:
        return _lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    kept = Counter()
    for i, t in texts:
        lines = (t or "").split("\n")
        rest = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        kept[i, len(lines), len(lines) - len(rest), None if t is None else "\n".join(rest)] += 1
    rows = without_shared_lines(documents, counts=True)
    assert Counter(map(tuple, rows.select("doc_id", "n_lines", "n_dropped", "text").collect())) == kept
    assert sum(n for (_, _, n, _), _ in kept.items()) >= 22 and set(documents.columns) < set(rows.columns)


def test_full_filter_of_changed_documents_loses_none(documents, monkeypatch):
    def rows() -> Counter:
        return Counter(map(tuple, without_shared_lines(documents, counts=True).select("doc_id", "n_dropped", "text").collect()))

    whole = rows()
    monkeypatch.setattr(line_dedup, "FILTER_BITS", 2)  # rules out next to nothing
    assert rows() == whole and any(n for _, n, _ in whole)


def test_concluded_work_leaves_only_its_result(spark):
    files = []

    def work():
        first = saved(spark.range(5), "first")
        files.extend(first.inputFiles())
        return first.where("id > 2")

    other = saved(spark.range(2), "other")
    assert sorted(r.id for r in concluded(work, "result").collect()) == [3, 4]
    assert other.count() == 2
    assert files and not any(Path(f.removeprefix("file://")).exists() for f in files)


@pytest.mark.parametrize("list_rows", [5_000, 3])
def test_near_duplicates_are_those_of_all_pairs(documents, texts, monkeypatch, list_rows):
    monkeypatch.setattr(similarity, "LIST_ROWS", list_rows)
    sets = {}
    for i, t in texts:
        words = _lower(t or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {tuple(r) for r in near_duplicates(documents).collect()} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert root[82] == 80 and root[101] == 90


@pytest.mark.parametrize("windows", [100_000, 5])
def test_benchmark_passages_are_found(spark, documents, texts, monkeypatch, windows):
    monkeypatch.setattr(decontamination, "WINDOWS", windows)
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = {i: pattern.findall(_lower(t or "")) for i, t in texts}
    items = [(1, " ".join(words[80][50:90])), (2, words[80][7]), (2, words[80][7]), (3, None), (4, "not found anywhere"), (5, " ".join(words[82][-14:]).upper())]
    rows = contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        hit, found, text = set(), set(), words[r.doc_id]
        for item, passage in items:
            passage = pattern.findall(_lower(passage or ""))
            for k in range(max(1, len(passage) - 12) if passage else 0):
                window = passage[k : k + 13]
                for at in range(len(text) - len(window) + 1):
                    if text[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(text), len(hit), found)
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(text))


def test_proximity_search_allows_moved_words(spark):
    docs = spark.createDataFrame([(1, "one two big three four"), (2, "one two three four"), (3, "four three two one")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    index = decontamination.build_index(docs)
    hits = lambda slop: {r.doc_id for r in decontamination.find_passages(index, items, 13, slop).collect() if r.matches}
    assert hits(0) == {2} and hits(1) == {1, 2}


def test_proximity_matches_stay_in_their_document(spark):
    docs = spark.createDataFrame([(1, "x y z"), (2, "b a a")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(9, "a a b")], "item_id long, text string")
    found = decontamination.find_passages(decontamination.build_index(docs), items, 13, 3).collect()
    spans = {r.doc_id: [(m.start, m.stop) for m in r.matches] for r in found if r.matches}
    assert spans.keys() == {2} and all(0 <= a < b <= 3 for a, b in spans[2])
    with pytest.raises(ValueError, match="words together"):
        decontamination.find_passages(decontamination.build_index(docs), items, 13, 60)


def test_shards_have_equal_counts_and_mixture(documents, texts):
    rows = interleaved_shards(documents.select("doc_id", "source"), shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(4)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in {r.source for r in rows}:
        per_shard = [sum(r.source == source and r.shard == s for r in rows) for s in range(4)]
        assert max(per_shard) - min(per_shard) <= 2


def test_fingerprints_survive_edits_and_offsets(documents, texts):
    ordered = sorted((i, t or "") for i, t in texts)
    edited = Counter()
    for (i, t), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        edited[i, fingerprints.half_edited(t, after)] += 1
    rows = fingerprints.edit_robustness(documents).collect()
    assert Counter((r.doc_id, r.edited_text) for r in rows) == edited
    by_id = {r.doc_id: r for r in rows}
    assert by_id[80].fingerprint == by_id[81].fingerprint and 0.15 < by_id[82].near_edited < 0.6
    text = dict(texts)[80]
    a, b, c = fingerprints.fingerprints([text, "moved by some words " + text, dict(texts)[90]])
    assert fingerprints.likeness(a, b) > 0.9 > 0.4 > fingerprints.likeness(a, c)


def test_equal_texts_have_equal_fingerprints_whatever_follows():
    rng = random.Random(8)
    texts = [_prose(rng, rng.choice([1, 2, 4, 9, 30]))[: rng.choice([5, 40, 400])] for _ in range(300)]
    alone = [fingerprints.fingerprints([t])[0].tolist() for t in texts]
    for order in (texts, texts[::-1], sorted(texts)):
        beside = dict(zip(order, fingerprints.fingerprints(order)))
        assert [beside[t].tolist() for t in texts] == alone


def test_license_notices_are_found_across_lines(spark):
    notice = "This work is licensed under\nthe GNU General Public License, version 3."
    rows = [(1, f"Some text.\n{notice}\nMore."), (2, "the licence of the work"), (3, None), (4, "RELEASED under the MIT license")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.n for r in documents.select("doc_id", license_notices(documents).alias("n")).collect()}
    assert [(n.license, n.first_line, n.last_line) for n in found[1]] == [("GPL-3.0-only", 1, 2)]
    assert found[2] == found[3] == [] and found[4][0].license == "MIT" and found[4][0].dice == 1


def test_license_notices_are_found_within_lines(spark):
    mit, apache = "Released under the MIT License.", "licensed under the Apache License, Version 2.0"
    rows = [  # made-up notices
        (1, f"Copyright 2020 Foo. {mit}"),
        (2, f"First line.\nThe tool, whose parts are {apache}, reads tables and writes them. {mit} It is small."),
        (3, f"{mit} " * 3),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.n for r in documents.select("doc_id", license_notices(documents).alias("n")).collect()}
    assert [(n.license, n.dice, n.first_line, n.last_line) for n in found[1]] == [("MIT", 1, 0, 0)]
    assert [(n.license, n.dice, n.first_line, n.last_line) for n in found[2]] == [("Apache-2.0", 1, 1, 1), ("MIT", 1, 1, 1)]
    assert [n.license for n in found[3]] == ["MIT"] * 3


def test_license_notices_get_the_name_of_their_own_version(spark):
    gnu = "redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        f"This program is free software; you can {gnu.format('General')}; either version 2 of the License, or (at your option) any later version.": ["GPL-2.0-or-later"],
        f"This library is free software; you can {gnu.format('Lesser General')}; either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "The tool is distributed under the GNU General Public License.": ["GPL-1.0-or-later"],
        "The tool is licensed under the GNU General Public License v3.": ["GPL-3.0-only"],
        "The tables are released under the GNU Affero General Public License v3.0.": ["AGPL-3.0-only"],
        "This project is distributed under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "This work is licensed under the law of the land.": [],
        "Licensed under the terms of this site. See the GNU General Public License.": [],
    }
    whole = {text: [name] for name, text in TEMPLATES if len(text) > 500}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "AGPL-3.0-only", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} <= {n for n, in whole.values()}
    expected = list((notices | whole).items())
    documents = spark.createDataFrame([(i, f"Made up.\n{text}\nEnd.") for i, (text, _) in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.n for r in documents.select("doc_id", license_notices(documents).alias("n")).collect()}
    assert [(t, [n.license for n in found[i]]) for i, (t, _) in enumerate(expected)] == expected


def test_toxicity_and_quality_hold_for_unseen_documents(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(900):  # made-up insults and junk stand for toxic and bad texts
        words, toxic, bad = _prose(rng, 80).split(), i % 4 == 0, i % 3 == 0
        if toxic:
            words[5], words[9] = rng.choice(["grobnik", "grobnikle"]), "zlurb"
        rows.append((i, " ".join(w + "%%%" * bad for w in words), f"s{i % 2}", "en"))
        labels.append((i, int(not bad), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("doc_id < 600")
    scores = documents.select("doc_id", toxicity(documents, fit(documents, known)).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id % 4 == 0) for r in scores)
    judged = document_quality(documents, known).collect()
    assert all((r.quality.probability >= 0.5) == (r.doc_id % 3 != 0) for r in judged)


def test_empty_tables_give_empty_results(spark, nothing, tmp_path):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(nothing, str(tmp_path / "orc"), path, end_id=0)
    results = [
        pack_documents(nothing, path, end_id=2), without_shared_lines(nothing), near_duplicates(nothing),
        contamination(nothing, items), interleaved_shards(nothing), fingerprints.edit_robustness(nothing),
        document_quality(nothing, labels), nothing.select(license_notices(nothing)),
        nothing.select(toxicity(nothing, fit(nothing, labels))), nothing.select(F.lit(1)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, documents, tmp_path):
    from corpus_pipeline import STAGES

    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    labels = spark.createDataFrame([(i, int(i != 3), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a passage that is not there")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents.select(*columns)
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert 80 in kept and not kept & {81, 82, 91}
    assert {r.doc_id for r in STAGES[-1][1](spark, docs, str(tmp_path)).collect()} == kept


def test_pipeline_judges_rows_with_missing_or_repeated_ids_by_themselves(spark, tmp_path):
    from corpus_pipeline import drop_benchmark_passages, keep_one_of_each_group

    rng = random.Random(8)
    a, b, c, passage = (" ".join(_prose(rng, 60).split()) for _ in range(4))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return Counter(tuple(r) for r in stage(spark, docs, str(tmp_path)).collect())

    rows = [(1, a), (1, a), (None, a), (1, b), (None, c), (None, c)]
    assert kept(keep_one_of_each_group, rows) == Counter([(1, a), (1, b), (None, c)])
    rows = [(None, passage), (None, a), (2, passage), (2, b), (3, c)]
    assert kept(drop_benchmark_passages, rows) == Counter([(None, a), (2, b), (3, c)])


def test_texts_below_the_threshold_are_not_paired(spark, monkeypatch):
    # Made up for the test: copies of one text, each with other words in a place of its own, about 0.7 alike.
    base = [f"w{i}" for i in range(400)]
    copies = [" ".join([*base[:at], *(f"x{at}y{i}" for i in range(32)), *base[at + 32 :]]) for at in range(0, 384, 32)]
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    paired, save = [], similarity.saved

    def counted(df, name):
        table = save(df, name)
        if name == "pairs":
            paired.append(table.count())
        return table

    monkeypatch.setattr(similarity, "saved", counted)
    assert [r.component_id for r in near_duplicates(rows).orderBy("doc_id").collect()] == list(range(len(copies)))
    assert sum(paired) <= 2


def test_workers_give_free_memory_back(monkeypatch):
    released = []
    monkeypatch.setattr(tables.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    batch = tables.pa.RecordBatch.from_arrays([tables.pa.array(["a" * 9, None, "b"])], ["text"])
    assert [part.num_rows for part in tables.text_slices([batch], limit=9)] == [2, 1]
    assert released == [1]


def _python_steps(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"ArrowEvalPython|MapInArrow", plan))


def test_a_filter_on_the_result_needs_no_second_worker_in_a_task(spark, documents):
    labels = spark.createDataFrame([(i, int(i != 3)) for i in range(40)], "doc_id long, quality int")
    assert _python_steps(document_quality(documents, labels).where("quality.probability >= 0.5")) == 1
    benchmark = spark.createDataFrame([(1, "a passage that is not there")], "item_id long, text string")
    assert _python_steps(contamination(documents, benchmark).where("contaminated")) == 1


def test_pipeline_stages_leave_only_the_ids_that_they_reject(spark, tmp_path):
    from corpus_pipeline import drop_benchmark_passages, keep_one_of_each_group

    def tables_left():
        return {p.name for p in Path(shared_folder(spark).removeprefix("file:")).glob("flowlens/llm/*")}

    rng = random.Random(9)
    spark.createDataFrame([(1, "a passage that is not there")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, _prose(rng, 60)) for i in range(4)], "doc_id long, text string")
    for stage in (keep_one_of_each_group, drop_benchmark_passages):
        before = tables_left()
        assert stage(spark, docs, str(tmp_path)).count() == 4
        assert [name.split("-")[0] for name in tables_left() - before] == ["rejected"]
