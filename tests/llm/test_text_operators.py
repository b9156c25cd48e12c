"""Each text operator against a plain Python version, on small tables with odd rows.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pinglake.llm import licenses, line_dedup, near_dedup
from pinglake.llm.chat_format import formatting_report
from pinglake.llm.components import connected_components, joined_components
from pinglake.llm.decontaminate import contamination_report, drop_contaminated
from pinglake.llm.licenses import file_licences
from pinglake.llm.line_dedup import (close_lines, drop_repeated_lines, line_hashes, repeated_line_report, similar_lines, word_levels,
                                     word_parities)
from pinglake.llm.mixing import mix_documents, mixing_report
from pinglake.llm.near_dedup import close_pairs, drop_near_duplicates, near_duplicate_report
from pinglake.llm.pii import detect, disguised, find_personal_data
from pinglake.llm.quality_rules import keep_good_documents, quality_report
from pinglake.llm.tables import with_row_keys, written
from pinglake.llm.token_files import (BATCH_SEQUENCES, SEQUENCE_LENGTH, TextEncoder, file_documents, file_schema, sequence_batches, tokenize,
                                      write_file)
from pinglake.llm.toxicity import TrainingLimits, fit, score_toxicity, sigmoid, training_texts

SCHEMA = "doc_id long, text string, source string, row_key int, doc string, size string, words int, component long"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgé", k=draw.randint(2, 7))) for _ in range(n)]


def edited(words: list[str], places: list[int]) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(words)]


ITEM = prose(99, 30)
BASE = prose(1, 120)
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join(edited(BASE, [5, 50])).upper().replace("É", "é"), " ".join(edited(BASE, list(range(0, 120, 4)))),
    " ".join(prose(2, 200)), " ".join(prose(3, 40) + ITEM[3:20]), "\n".join([" ".join(prose(4, 12))] * 6), "", None, "one", " \n\t ",
    "Mail a.b@mail.example or 10.0.0.1 #now & then", " ".join(ITEM), " ".join(prose(5, 5000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"host{i % 3}" if i % 5 else None, 1, "x", "y", 2, 3) for i, text in enumerate(TEXTS)]
    rows += [(None, TEXTS[4], "host1", 1, "x", "y", 2, 3), rows[4], (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def unique_docs(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(ITEM)), (20, "one"), (3, None), (4, "")], "item_id long, text string")


def test_stages_keep_the_columns_and_survive_odd_rows_and_empty_tables(docs, benchmark):
    stages = [keep_good_documents, drop_near_duplicates, lambda d: drop_contaminated(d, benchmark), mix_documents, drop_repeated_lines]
    for stage in stages:
        result = stage(docs)
        assert result.columns == docs.columns
        known = {row for row in docs.collect()}
        assert stage is drop_repeated_lines or set(result.collect()) <= known
        assert stage(docs.where("false")).count() == 0


def test_quality_measures(docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    texts = {row.doc_id: row.text for row in docs.where("doc_id is not null").collect()}
    for row in quality_report(docs).where("doc_id is not null").collect():
        assert tuple(row)[1:6] == expected(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)


def test_a_host_of_failing_documents_is_rejected(spark):
    good = [(i, " ".join(prose(i, 30)), "fine") for i in range(40)]
    bad = [(100 + i, "spam", "farm") for i in range(40)] + [(200, " ".join(prose(200, 30)), "farm")]
    few = [(300, "short", "small"), (301, " ".join(prose(301, 30)), "small")]
    kept = {r.doc_id for r in keep_good_documents(spark.createDataFrame(good + bad + few, "doc_id long, text string, source string")).collect()}
    assert kept == set(range(40)) | {301}


def test_near_duplicates_match_all_pairs(unique_docs):
    texts = {row.doc_id: (row.text or "").encode().lower().split() for row in unique_docs.collect()}
    sets = {i: set(zip(w, w[1:])) or {tuple(w)} - {()} for i, w in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    expected = {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert {tuple(row) for row in near_duplicate_report(unique_docs).collect()} == expected
    assert {0, 1, 2} <= {i for i in group if group[i] == 0} and group[3] == 3


@pytest.mark.parametrize("crowded, block", [(10 ** 9, 1), (0, 1500), (0, 10 ** 6)])
def test_loose_groups_match_all_pairs_listed_or_in_blocks(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(near_dedup, "CROWDED", crowded)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    draw = random.Random(12)
    texts = [edited(BASE, draw.sample(range(120), draw.randint(0, 16))) for _ in range(60)]
    texts = [[f"{w}{i % 7}" if w.startswith("new") else w for w in text] for i, text in enumerate(texts)]
    sets = [set(zip(w, w[1:])) for w in texts]
    links = [(a, b) for a in range(60) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = list(range(60))
    for _ in range(60):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_report(docs).collect()} == dict(enumerate(group))
    assert 5 < len(set(group)) < 50


def test_pairs_with_half_of_their_signature_bytes_are_compared(spark):
    classes = spark.createDataFrame([(1, 9, bytes(72)), (2, 9, bytes(36) + b"x" * 36)], "class_id long, n_shingles long, signature binary")
    assert close_pairs(spark.createDataFrame([(1, 2)], "a long, b long"), classes, 80).count() == 1


def test_texts_that_are_not_compared_are_not_shuffled(unique_docs, monkeypatch):
    plans = []
    monkeypatch.setattr(near_dedup, "written", lambda df, purpose: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or written(df, purpose))
    near_duplicate_report(unique_docs).collect()
    chosen = [line for plan in plans for line in plan.splitlines() if "LeftSemi" in line and "row_key" in line]
    assert chosen and all("BroadcastHashJoin" in line for line in chosen)


def test_written_tables_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {path for folder in blocks.localDirsString() for path in Path(folder).rglob("shuffle_*.data")}
    before = files()
    assert written(spark.range(1000).repartition(5, "id"), "shuffled").count() == 1000
    until = time.monotonic() + 10
    while (left := {path for path in files() - before if path.stat().st_size > 1000}) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left


def test_parquet_tables_get_row_keys_without_a_copy(spark, tmp_path):
    rows = [(i % 7 or None, f"{i % 5} " + "".join(random.Random(i % 5).choices("abcdefgh", k=5000))) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "a table"))
    table = spark.read.parquet(str(tmp_path / "a table"))
    keyed = with_row_keys(table, "test")
    assert not [file for file in keyed.inputFiles() if "a%20table" not in file and Path(file.removeprefix("file:")).stat().st_size > 5000]
    assert [r.row_key for r in keyed.orderBy("row_key").collect()] == [r.row_key for r in keyed.repartition(5).orderBy("row_key").collect()]
    for docs in (table, table.crossJoin(spark.range(2)), table.unionByName(table), table.where("doc_id > 2")):
        keyed = with_row_keys(docs, "test")
        assert keyed.select("row_key").distinct().count() == docs.count()
        assert sorted(map(str, keyed.select("doc.*").collect())) == sorted(map(str, docs.collect()))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)} | {7: 7, 7000: 7}

    some, more = chain[::2], chain[1::2] + [(3, 129), (5000, 5001)]
    pairs = lambda links: spark.createDataFrame(links, "a long, b long")
    step_by_step = joined_components(connected_components(pairs(some)), pairs(more))
    at_once = connected_components(pairs(some + more))
    assert sorted(map(tuple, step_by_step.collect())) == sorted(map(tuple, at_once.collect()))


def test_contamination(unique_docs, benchmark):
    found = {r.doc_id: r for r in contamination_report(unique_docs, benchmark).collect()}
    assert len(found) == len(TEXTS)
    assert (found[5].n_words, found[5].n_hit, found[5].n_items, found[5].contaminated) == (57, 17, 1, True)
    assert (found[12].n_hit, found[9].n_hit, found[9].contaminated) == (30, 1, True)
    assert not any(found[i].contaminated for i in (0, 4, 7, 8, 13))


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, " ".join(["w"] * (1 + i % 50)), ["a", "b", "c", None][i % 4]) for i in range(4000)],
                                 "doc_id long, text string, source string")
    rows = mixing_report(docs).collect()
    total, taken = sum(r["size"] for r in rows), defaultdict(int)
    for r in rows:
        taken[r.target, r.source_size] += r.taken
        assert r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
    assert sum(target for target, _ in taken) == pytest.approx(total)
    assert all(abs(words - target) <= 50 for (target, _), words in taken.items())


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by weight, with whatever is above a source's limit shared among the others again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight, capped = {name: weights[i % 3] for i, name in enumerate(names)}, {}
    while True:
        free = [name for name in names if name not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        targets = capped | {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        over = {name: most * sizes[name] for name in free if targets[name] > most * sizes[name]}
        if not over:
            return targets
        capped |= over


def test_mix_targets_and_reruns(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(["w"] * draw.randint(0, 40)), draw.choice(["a", "b", "b", "b", "c", "c", None])) for i in range(1500)]
    rows += [(7, "some equal rows", "d")] * 40 + [(None, "no id", "a"), (8, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    found = mixing_report(docs.repartition(7, "text")).collect()
    by_size = {r.source_size: r.target for r in found}
    assert {sizes[name]: pytest.approx(target) for name, target in plain_targets(sizes).items()} == by_size
    again = mixing_report(docs.repartition(3)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def test_token_files_round_trip(unique_docs, spark):
    special = spark.createDataFrame([(50, "a <|endoftext|> b"), (51, "a<|endoftext|>, b <|endoftext")], "doc_id long, text string")
    unique_docs = unique_docs.select("doc_id", "text").union(special)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(unique_docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(map(tuple, tokenize(unique_docs, path).collect())) == expected
    assert tokenize(unique_docs.where("false"), path).count() == 0


def test_known_words_take_little_memory():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array([" ".join("".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(50_000)) + "."])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    ids, lengths = encoder(texts)
    assert ids.tolist() == encoder.tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids and lengths.tolist() == [len(ids)]
    del ids, lengths
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 50 * 50_000


def test_token_files_hold_back_no_more_than_a_batch(tmp_path):
    full, drawn = BATCH_SEQUENCES * SEQUENCE_LENGTH, []

    def parts():
        for number, lengths in enumerate([[5, full // 2], [full * 5 // 2, 1], [full // 2 - 6], [9]]):
            drawn.append(number)
            ids = np.arange(sum(lengths)).astype("<u2")
            yield pa.array(range(10 * number, 10 * number + len(lengths))), np.array(lengths), ids

    batches = sequence_batches(parts(), np.dtype("<u2"))
    first = next(batches)
    assert first.num_rows == BATCH_SEQUENCES and drawn == [0, 1]
    schema = file_schema(np.dtype("<u2"), SEQUENCE_LENGTH)
    expected, start = [], 0
    for doc_ids, lengths, ids in parts():
        for doc_id, piece in zip(doc_ids.to_pylist(), np.split(ids, np.cumsum(lengths)[:-1])):
            expected.append(((doc_id, start, len(piece)), zlib.crc32(piece.astype("<u4"))))
            start += len(piece)
    assert write_file(str(tmp_path), "tokens", 0, chain([first], batches), schema) == start
    documents, sums = file_documents(str(tmp_path / "tokens.arrow"))
    assert list(zip((tuple(d.values()) for d in documents.to_pylist()), sums)) == expected


def test_chat_formatting_reads_back(spark):
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<||x<|"), (2, 0, None, None), (2, 1, "a\nb", "<"), (3, 0, "assistant", "")]
    found = {r.conv_id: r for r in formatting_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [(found[i].n_turns, found[i].loss_chars, found[i].in_order) for i in (1, 2, 3)] == [(2, 6, True), (2, 0, False), (1, 0, False)]


def test_personal_data(docs):
    row = find_personal_data(docs).where("n_email > 0").first()
    assert (row.n_email, row.n_ip, row.spans) == (1, 1, "email:5:21,ip:25:33")
    for text, kind in [("write jan [at] mail (dot) example", "email"), ("jаn@mail.example", "email"),
                       ("ring plus one two three four five six seven eight nine zero one", "phone")]:
        (found, start, end), = disguised(text, detect(text))
        assert found == kind and text[start:end] in text and start == text.find(text[start:end])
    assert not disguised("meet at noon (or one two three)", set())


def test_plain_identifiers_follow_their_patterns():
    """Random strings of the characters that matter, against one pattern per kind as it is defined."""
    def spans(pattern, text, passes=lambda found: True):
        return {m.span() for m in re.finditer(pattern, text) if passes(m[0])}

    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(reversed(d))) % 10 == 0
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choices(draw.choice(["ab.@-%é ", "0129. ", "0123456789 -", "+0123456789 ().-"]), k=draw.randint(1, 60)))
        expected = {
            "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
            "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda f: all(int(p) <= 255 for p in f.split("."))),
            "card": spans(r"[0-9]([\x20-]?[0-9])+", text, lambda f: 14 <= len(digits(f)) <= 19 and luhn(digits(f))),
            "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda f: 10 <= len(digits(f)) <= 15)}
        assert detect(text) == {(kind, *span) for kind, found in expected.items() for span in found}, text


@pytest.mark.parametrize("text, n", [("a-" * 500_000 + " jan (at) mail dot example", 1), ("x.y@mail.example " * 100_000 + "jan (at) mail dot example", 1),
                                     ("one two " * 100_000, 0), ("a at b " * 100_000 + "(at)", 0), ("a.b dot " * 100_000 + "@", 0)])
def test_long_texts_take_seconds(text, n):
    start = time.monotonic()
    assert len(disguised(text, detect(text))) == n
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("at", ["@", " at ", " AT ", " (at) ", "[at]", " {@} "])
@pytest.mark.parametrize("dot", [".", " dot ", " DOT ", " (dot) ", "[.]"])
def test_disguised_signs_in_any_mix(at, dot):
    address = f"jan{at}mail{dot}example"
    text = f"Please write, {address}, soon"
    found = disguised(text, detect(text))
    # A plain address is no disguise, and "us at mail.example" no address.
    assert found == (set() if dot == "." and at.lower() in ("@", " at ") else {("email", 14, 14 + len(address))})
    number = dot.join(["10", "0", "0", "1"])
    assert detect(number) | disguised(number, detect(number)) == {("ip", 0, len(number))}


def test_classifier_ignores_group_names(docs, spark):
    draw = random.Random(3)
    texts = [set(draw.sample(prose(7, 60), 8)) | ({"vile"} if i % 4 == 0 else set()) | ({"muslim"} if i % 4 == 0 and i % 3 else set()) for i in range(400)]
    weights, bias = fit([" ".join(sorted(words)) for words in texts], [int(i % 4 == 0) for i in range(400)])
    assert sigmoid(weights["vile"] + weights["vile*"] + bias) > 0.5
    assert sigmoid(weights["muslim"] + weights["musl*"] + bias) < 0.5
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, labels, TrainingLimits(steps=5)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)


def test_classifier_learns_from_twelve_thousand_texts(spark):
    docs = spark.range(16_000).selectExpr("id AS doc_id", "'some words' AS text", "cast(id % 2 AS int) AS toxic")
    assert len(training_texts(docs, docs, TrainingLimits())[0]) == 12_000


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/b/c/x.py", "code"), ("a/y.py", None), ("z.py", ""), (None, "text"), ("a/b/own.py", "# Licensed under CC BY-NC 4.0.")]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": "MIT", "a/b/COPYING": "Apache-2.0", "a/b/c/x.py": "Apache-2.0", "a/y.py": "MIT", "z.py": None,
                     None: None, "a/b/own.py": "CC-BY-NC-4.0"}


def test_licence_texts_and_headers_are_found_across_lines(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\nimport os")
    folder = Path(licenses.__file__).parent / "licence_texts"
    texts = {"GPL-3.0": [gpl], "Apache-2.0": ["Copyright 2020 Some Body. Licensed under the Apache License, Version 2.0 (the License); you may not"],
             "MIT": ["This small tool for maps is released under the MIT License and comes with examples", "// SPDX-License-Identifier: MIT\nint x;",
                     "Copyright 2020 Some Body " + " ".join((folder / "MIT.txt").read_text().split())],
             None: ["Released under the Harbour License", "The fisher had a license and the permission of the town to use the boat"]}
    for file in folder.iterdir():
        texts.setdefault(file.stem, []).append("Copyright 2020 Some Body\n" + file.read_text())
    rows = [(f"{name}/{i}", text) for name, some in texts.items() for i, text in enumerate(some)]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: None if path.startswith("None") else path.split("/")[0] for path, _ in rows}


def test_repeated_lines(spark):
    line = prose(8, 60)
    rows = [(1, " ".join(line) + "\nalone here\n\n"), (2, "first words\n" + " ".join(line).upper() + "!"), (3, None), (4, "12\n12")]
    found = {r.doc_id: (r.n_lines, r.repeated) for r in repeated_line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][0] == 4 and found[3] == (0, []) and found[4] == (2, [1])
    assert sorted(found[1][1] + found[2][1]) in ([0], [1])


def test_words_of_all_documents_are_counted(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "row_key long, text string")
    assert not spark.range(1).select(word_levels(docs) == word_levels(docs.where("text IS NULL"))).first()[0]


def test_unlike_lines_are_dropped_before_their_words_are_joined(spark):
    words = prose(5, 40)
    lines = [words, edited(words, [3, 20]), words[:2] + prose(6, 38)]
    hashes = line_hashes(spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "row_key long, text string"))
    parities = word_parities(hashes.selectExpr("row_key AS line_hash", "numbers"))
    assert close_lines(spark.createDataFrame([(0, 1), (0, 2)], "a long, b long"), parities, 80).collect() == [(0, 1)]


def test_only_lines_of_close_pairs_are_stored_for_comparison(spark, monkeypatch):
    words, stored = prose(5, 40), {}
    unlike = [prose(seed, 38) for seed in (6, 7, 8)]
    frequent = [[word] * 8 for line in unlike for word in line]  # so the pair that the unlike lines share is their rarest
    lines = [words, edited(words, [3, 20]), *(["rare", "pair", *line] for line in unlike), *frequent]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "row_key long, text string")
    hashes = written(line_hashes(docs), "test")
    monkeypatch.setattr(line_dedup, "written", lambda df, purpose: stored.setdefault(purpose, []).append(out := written(df, purpose)) or out)
    assert similar_lines(hashes, docs).count() == 2
    assert stored["line-keys"][0].select("line_hash").distinct().count() == 5
    assert sum(codes.count() for codes in stored["line-codes"]) == 2


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_every_similar_pair_of_lines_is_in_one_group(spark):
    draw, lines = random.Random(11), []
    for family, n in enumerate([5, 6, 8, 10, 10, 12, 15, 20, 25, 30, 40, 60]):  # drifting copies: neighbours are similar, far ones aren't
        words = prose(100 + family, n)
        for step in range(25):
            lines.append(" ".join(words))
            words = [*words]
            for _ in range(draw.randint(1, n // 5)):
                place, new = draw.randrange(len(words)), "new" + "".join(draw.choices("abcdefgh", k=4))
                words[place:place + draw.choice([0, 1, 1, 1])] = [new]
            words = words[:n]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "row_key long, text string")
    hashes = written(line_hashes(docs), "test")
    group = {r.line_hash: r.component for r in similar_lines(hashes, docs).collect()}
    words = {r.line_hash: lines[r.row_key].split() for r in hashes.collect()}
    similar = [(a, b) for a in words for b in words if a < b and abs(len(words[a]) - len(words[b])) <= 12 and set(words[a]) & set(words[b])
               and 5 * word_edits(words[a], words[b]) <= max(len(words[a]), len(words[b]))]
    assert len(similar) > 200
    assert [(words[a], words[b]) for a, b in similar if a not in group or group[a] != group.get(b)] == []
