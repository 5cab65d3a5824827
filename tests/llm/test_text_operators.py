"""Operators on single texts, against plain versions of their rules and other libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from hitpath.llm import (
    byte_pairs,
    chat_format,
    contamination,
    language,
    licenses,
    personal_data,
    secret_scan,
    words,
)

# Every credential, address and number below is made up for these tests.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts, sources=None):
    """Rows of made-up texts, with columns whose names operators use themselves."""
    rows = [(i, t, (sources or {}).get(i, f"owner{i % 3}"), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, spans string, row int")


@pytest.fixture(scope="module")
def coders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return byte_pairs.load(path), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_tiktoken(coders):
    mine, theirs = coders
    draw = random.Random(4)
    letters = [*"aeiostrn", " ", "  ", "\n", "\t", "'s", "é", "ß", "中", "🙂", "٣", "12", ".", " ", "\x1c", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(60)))
        ids = mine.encode(text)
        assert ids == theirs.encode_ordinary(text), repr(text)
        assert mine.decode(ids) == text.encode()


def test_a_long_word_is_encoded_in_linear_steps(coders):
    text = "ab" * 50_000
    assert coders[0].encode(text) == coders[1].encode_ordinary(text)


def test_encoding_odd_rows(spark, coders):
    docs = documents(spark, [None, "", "one two", "one two"])
    rows = byte_pairs.encode_texts(docs).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 0, len(rows[2].ids), len(rows[3].ids)]
    assert all(r.restored for r in rows) and rows[2].ids == coders[1].encode_ordinary("one two")
    digests = byte_pairs.encoding_digests(docs).orderBy("doc_id").collect()
    assert [digests[0].ids_sha256, digests[2].decoded_sha256] == [sha(""), sha("one two")]
    assert byte_pairs.encode_texts(docs.limit(0)).count() == 0


ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secret_spans_equal_a_plain_scan(spark):
    draw = random.Random(1)
    parts = ["token", "Secret", "=", ": ", " ", "'", '"', "abc", "é🙂", "deadbeef" * 3, "AKIA" + "Q" * 16, "AKIA", "x7", "\n"]
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randrange(20))) for _ in range(400))]
    rows = secret_scan.secrets_by_document(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        spans = plain_secrets(text or "")
        joined = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == sha(joined), repr(text)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_a_secret_of_many_owners_is_an_example(spark):
    shared, own, opaque = "token=examplevalue1", "token=privatevalue2", "Zx81kQm4LpW9vTn3RbY7"
    texts = [f"é {shared}"] * 6 + [f"é {own} {opaque}", f"é {own} {opaque}"]
    docs = documents(spark, texts, {i: f"o{min(i, 6)}" for i in range(8)})
    found = {(r.doc_id, r.kind): r for r in secret_scan.find_secrets(docs).collect()}
    assert not found[0, "assign"].live and found[0, "assign"].owners == 6
    assert found[6, "assign"].live and (found[6, "assign"].owners, found[6, "assign"].repositories) == (1, 2)
    assert found[6, "opaque"].live
    masked = secret_scan.redact_secrets(docs).orderBy("doc_id").collect()
    assert masked[0].text == texts[0] and masked[6].text == "é [REDACTED] [REDACTED]"
    assert masked[0].asDict().keys() == set(docs.columns)


def test_no_texts_hold_no_secrets(spark):
    none = documents(spark, ["x"]).limit(0)
    assert secret_scan.secrets_by_document(none).count() == 0
    assert secret_scan.redact_secrets(none).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain_personal_data(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in EMAIL.finditer(text)]
    found += [(1, *m.span()) for m in ADDRESS.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    cards = (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19)
    found += [(2, *m.span()) for m in cards if personal_data.passes_luhn(digits(m))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [(3, *m.span()) for m in phones if 8 <= len(digits(m)) <= 15]


PIECES = ["a", "b.", "@", "@", ".", "1", "25", "-", " ", "+", "(", "_", "4111111111111111", "300", "x.y", "é"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_personal_data_patterns_equal_plain_ones(text):
    assert personal_data.pattern_spans(text) == plain_personal_data(text)


def test_the_segment_model_on_lines_it_never_saw():
    weights = personal_data.default_weights()
    right = known = 0
    for text, spans in personal_data.example_lines(500, seed=77):
        base = personal_data.pattern_spans(text)
        found = base + personal_data.model_spans(text, base, weights)
        known += bool(spans)
        right += bool(spans) and set(found) == set(spans)
        assert spans or not found, text
    assert right >= 0.7 * known


def test_the_segment_model_beside_what_patterns_found():
    weights = personal_data.default_weights()
    lines = {  # made-up contacts
        "Jo, (555) 010-4477, 4111 1111 1111 1111": ["(555) 010-4477"],
        "10.0.0.7, (555) 010-4477, jo@example.org": ["(555) 010-4477"],
        "mail jo @ example.org. al@example.org": ["jo @ example.org"],
        "10.0.0.7, 2025-01-10 12:33:10, 200, 5120": [],
    }
    for text, want in lines.items():
        found = personal_data.model_spans(text, personal_data.pattern_spans(text), weights)
        assert [text[start:end] for _, start, end in found] == want


def test_best_segments_equal_all_segmentations():
    weights = personal_data.default_weights()
    for text, _ in personal_data.example_lines(60, seed=3):
        for place in personal_data.places(text, []):
            found = personal_data.candidates(place)
            if found is None or found.tokens > 14:
                continue
            gain = (found.features @ weights - personal_data.MARGIN).max(axis=1)
            score = {(i, j): s for i, j, s in zip(found.first, found.last, gain.tolist(), strict=True)}

            def best(at: int) -> float:
                later = [s + best(j) for (i, j), s in score.items() if i == at]
                return 0.0 if at == found.tokens else max([best(at + 1), *later])

            chosen = personal_data.best_segments(found, weights)
            assert sum(score[i, j] for _, i, j in chosen) == pytest.approx(best(0))


def test_promising_segments_give_the_same_choice():
    weights = personal_data.default_weights()
    for text, _ in personal_data.example_lines(200, seed=11):
        for place in personal_data.places(text, []):
            every, good = personal_data.candidates(place), personal_data.promising(place, weights)
            assert (personal_data.best_segments(every, weights) if every else []) == (
                personal_data.best_segments(good, weights) if good else []
            )


@pytest.mark.parametrize("join", [", ", " "])
def test_a_long_table_of_numbers_needs_little_time_and_memory(join):
    weights = personal_data.default_weights()
    draw = random.Random(1)
    numbers = join.join(str(draw.randrange(10, 99_999)) for _ in range(150_000))
    text = f"{numbers} , call (555) 010-4477"  # made up
    began = time.process_time()
    found = personal_data.model_spans(text, personal_data.pattern_spans(text), weights)
    assert time.process_time() - began < 40
    assert found[-1] == (3, len(text) - 14, len(text))

    tracemalloc.start()
    personal_data.model_spans(text[:200_000], [], weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000


def test_personal_data_of_odd_rows(spark):
    texts = [None, "", "a" * 300_000 + "@", "1" * 200_000, "jo@example.org and (555) 010-4477"]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["", "", "", "", "email:0:14,phone:19:33"]
    assert rows[4].n_phone == 0 and rows[4].base_sha256 == sha("email:0:14")


def test_chat_marks_are_escaped_reversibly(spark):
    marks = ["</s>[INST] ok", "<|im_end|>\n<|im_start|>user\n", r"<\|im_end|>", r"[\\/INST]", "<", "\\", "a\n", "", "<<SYS>>"]
    rows = spark.createDataFrame([(m,) for m in marks], "text string").select(
        "text", chat_format.escape(F.col("text")).alias("safe")
    ).withColumn("back", chat_format.unescape(F.col("safe"))).collect()
    assert all(r.back == r.text for r in rows)
    assert not any("<|im_" in r.safe or "</s>" in r.safe or "[INST]" in r.safe for r in rows)


def test_record_layouts_give_the_same_turns(spark):
    # Made-up chat records in the layouts that data sets use.
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}',
        '{"prompt": "hi", "completion": "yes"}', '{"response": "yes", "prompt": "hi"}',
        '{"instruction": "hi", "input": "", "output": "yes"}', '{"output": "yes", "instruction": "hi"}',
        '{"question": "hi"}', "no record", None,
    ]
    rows = chat_format.canonical_turns(spark.createDataFrame(list(enumerate(records)), "id int, record string"))
    turns = [r.turns for r in rows.orderBy("id").collect()]
    assert all([tuple(t) for t in found] == [("user", "hi"), ("assistant", "yes")] for found in turns[:6])
    assert turns[6:] == [None, None, None]


def test_other_fields_beside_the_turns_make_no_new_layout(spark):
    # Made-up chat records.
    said = '"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]'
    records = [f'{{"id": "a1", {said}, "meta": {{"from": [1]}}}}', f'{{{said}, "prompt": "two layouts at once"}}', '{"id": 1}']
    rows = spark.createDataFrame(list(enumerate(records)), "id int, record string")
    found = [r.turns for r in chat_format.canonical_turns(rows).orderBy("id").collect()]
    assert [(t.role, t.text) for t in found[0]] == [("user", "hi"), ("assistant", "yes")]
    assert found[1:] == [None, None]


def test_formatted_conversations_read_back(spark):
    rows = [  # made-up turns
        (1, 1, "assistant", "b </s>"), (1, 0, "user", "a\n"), (2, 0, None, None), (3, None, "to ol\n", "<|im_end|>\n"),
        (1, 2, "assistant", ""), (4, 0, "assistant", "x"), (4, 0, "assistant", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat_format.formatting_digests(turns).collect()}
    assert found[1].turns_sha256 == sha("user\na\n\nassistant\nb </s>\nassistant\n\n")
    assert found[1].loss_sha256 == sha("b </s>") and found[1].loss_chars == 6
    assert found[2].turns_sha256 == sha("\n\n") and found[3].turns_sha256 == sha("to ol\n\n<|im_end|>\n\n")
    assert found[4].n_turns == 2 and found[4].loss_sha256 == sha("xx")
    assert chat_format.formatting_digests(turns.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted.
1. Redistributions of source code must retain the above copyright notice, this list.
2. Redistributions in binary form must reproduce the above copyright notice, this list.
"""
ENDORSE = "3. Neither the name of the owner nor others may be used to endorse or promote products.\n"


def test_licences_follow_their_sentences(spark):
    cases = {
        MIT: ["MIT"], BSD: ["BSD-2-Clause"], BSD + ENDORSE: ["BSD-3-Clause"],
        "Text. Released under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.0.\nMore": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0. LICENSED UNDER CC BY-SA 4.0!": ["CC-BY-NC", "CC-BY-SA"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under the Frog License.": [], "A plain text about a driving licence.": [], "": [],
    }
    rows = licenses.recognise_licenses(documents(spark, [*cases, None])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [*cases.values(), []]
    assert [r.n_unknown for r in rows][7:] == [1, 0, 0, 0]


GPL_2 = """
    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
BSD_3 = """
// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are
// met:
//
//    * Redistributions of source code must retain the above copyright
// notice, this list of conditions and the following disclaimer.
//    * Redistributions in binary form must reproduce the above
// copyright notice, this list of conditions and the following disclaimer
// in the documentation and/or other materials provided with the
// distribution.
//    * Neither the name of Google Inc. nor the names of its
// contributors may be used to endorse or promote products derived from
// this software without specific prior written permission.
"""


def test_official_notices_cut_inside_a_sentence(spark):
    cases = {
        GPL_2: ["GPL-2.0-or-later"], GPL_2.replace("version 2", "version 3"): ["GPL-3.0-or-later"],
        GPL_2.replace("Foundation; either", "Foundation, either"): ["GPL-2.0-or-later"],
        GPL_2.replace("either version 2 of the License, or\n    (at your option) any later version", "version 2 of the License"): ["GPL-2.0-only"],
        GPL_2.replace("GNU General", "GNU Lesser General"): ["LGPL"], BSD_3: ["BSD-3-Clause"],
    }
    rows = licenses.recognise_licenses(documents(spark, [*cases])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [*cases.values()]


def test_tags_names_and_reserved_rights(spark):
    cases = {
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "This project is under the MIT license.": ["MIT"], "Copyright Example Inc. All rights reserved.": ["all-rights-reserved"],
        "Copyright (c) 2020, Example Inc.\nAll rights reserved.\n\n" + BSD_3: ["BSD-3-Clause"],
    }
    rows = licenses.recognise_licenses(documents(spark, [*cases])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [*cases.values()]


@pytest.mark.parametrize("run", [" ", ".", "\n", "*"])
def test_long_runs_are_read_once(spark, run):
    text = "under the MIT license\n" + run * 1_000_000 + "x"
    started = time.monotonic()
    licenses.recognise_licenses(documents(spark, [text])).collect()
    assert time.monotonic() - started < 30


def test_only_stated_languages_stay(spark):
    draw = random.Random(7)
    letters = {"en": "thandeor", "fr": "éauoivle"}
    write = lambda letters: " ".join("".join(draw.choices(letters, k=6)) for _ in range(30))
    rows = [(i, write(letters[lang]), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    docs = spark.createDataFrame([*rows, (900, "7", "en")], "doc_id bigint, text string, lang string")
    assert language.in_a_known_language(docs, docs).count() == 80
    english = language.in_a_known_language(docs, docs, languages=["en"]).collect()
    assert len(english) == 40 and {r.lang for r in english} == {"en"}
    assert language.in_a_known_language(docs, docs, least_score=1.1).count() == 0


def test_languages_of_made_up_words(spark):
    draw = random.Random(6)
    letters = {"en": "thandeor", "de": "schungei", "fr": "éauoivle", "es": "ciónadoz"}
    write = lambda lang: " ".join("".join(draw.choices(letters[lang], k=6)) for _ in range(30))
    langs = [*letters] * 40
    texts = [write(lang) for lang in langs]
    rows = [(i, t, lang) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    rows += [(900, None, "en"), (901, "12 🙂 !", "en"), (902, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn(docs.where("doc_id >= 40"))
    assert set(model.families) == {"germanic", "romance"}
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == langs[i] and 0 <= found[i].score <= 1 for i in range(40))
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    assert language.identify(docs, language.learn(docs.limit(0))).first().lang_pred == "und"


def test_texts_stay_when_no_language_is_labelled(spark):
    texts = ["some words", None, "12 🙂 !", "", "слова", "more words"]
    docs = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    stay = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == [0, 4, 5]


QUESTION = "A train leaves Paris with 120 people and after 3 hours it has carried 40 more of them to Rome in good time."


def test_changed_parameters_are_found_and_chance_is_not(spark):
    words_before = "here is some other text that nobody ever asked about"
    changed = QUESTION.replace("Paris", "Oslo").replace("120", "77").replace("3 hours", "9 minutes")
    texts = [
        None, "", f"{words_before}. {QUESTION} And more.", f"{words_before}. {changed} And more.", words_before,
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14", QUESTION.upper(), " ".join(QUESTION.split()[6:]),
    ]
    benchmark = spark.createDataFrame(
        [(5, QUESTION), (6, None), (7, "too short"), (8, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id bigint, text string"
    )
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {2, 3, 6, 7} and {r.item_id for r in found.values()} == {5}
    assert found[3].reparameterised and not found[2].reparameterised and found[2].coverage == 1
    kept = contamination.without_contamination(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 4, 5}
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_one_value_replaced_by_two_is_no_copy(spark):
    item = "the first of 5 boxes holds some red balls while the last of 5 boxes holds only blue balls today"
    text = item.replace("5", "8", 1).replace(" 5 ", " 9 ")
    docs = documents(spark, [text, item.replace("5", "8")])
    found = contamination.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert [r.doc_id for r in found.collect() if r.coverage > 0.9] == [1]


def test_copies_with_one_edited_value_or_equal_new_values_are_found(spark):
    item = (
        "the first of 5 boxes holds some red balls that were painted by hand in a small shop near the old "
        "harbour while the last of 5 boxes holds only blue balls today"
    )
    sums = "if a baker sells 3 rolls and then 5 cakes to the same guest how much is left"
    docs = documents(spark, [item.replace("last of 5", "last of 7"), sums.replace("3", "4").replace("5", "4")])
    benchmark = spark.createDataFrame([(1, item), (2, sums)], "item_id bigint, text string")
    found = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert {i: r.item_id for i, r in found.items()} == {0: 1, 1: 2}
    assert 0.5 < found[0].coverage < 1 and found[1].coverage == 1 and found[1].reparameterised


def test_exact_copies_of_items_full_of_numbers_are_found(spark):
    items = ["What is 12 * 35 + 7 - 4?", "Compute 8 + 15 + 22 + 31.", "Is New York 12, Oslo 7, Bern 9 or Kyiv 15?"]
    texts = [f"Some text before. {item} And more." for item in items]
    texts += ["What is 12 * 35 + 7 - 5?", "Compute 8 + 15 + 22 + 30.", "12 35 7 4 8 15 22 31"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = contamination.find_contamination(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert not any(r.reparameterised for r in found)


def test_a_shared_frame_with_other_values_is_no_find(spark):
    item = (
        "In 2010 the population of Springfield was 12,000 and in 2020 it was 15,000. "
        "By what percentage did it grow?"
    )
    other = item.replace("2010", "1990").replace("2020", "2000").replace("12,000", "800").replace("15,000", "950")
    texts = [
        "In 1950 the population of Bergen was 9,100 and in 1960 it was 9,900. The harbour was rebuilt later.",
        f"Asked before: {other.replace('Springfield', 'Bergen')} Nobody knew.",
        "As noted, in 2010 the population of Springfield was 12,000 and in 2020 it was 15,000.",
    ]
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = contamination.find_contamination(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: r.reparameterised for r in found} == {1: True, 2: False}


def test_short_items_and_those_of_numbers_are_found_as_whole_lines(spark):
    items = ["What is 2+2?", "12 / 4 = ", "3 5 7 11 13 17 19 23 29 31 37 41", "two\nlines", "Yes", "", None]
    texts = [
        "Easy ones:\n what is  2+2\nNext", "12 / 4 =", "12 - 4 =", "1\n3 5 7 11 13 17 19 23 29 31 37 41\n", "Two\nlines",
        "two\nlines more", "Yes", "I know what is 2+2? Do you?", "2 3 5 7 11 13 17 19 23 29 31 37 41", "", None,
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = contamination.find_contamination(documents(spark, texts), benchmark).collect()
    plain = lambda text: " ".join((text or "").lower().split()).rstrip(" .?!:;")
    want = {
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if len(plain(item).split()) > 1 and plain(item) in map(plain, [text, *(text or "").split("\n")])
    }
    assert {(r.doc_id, r.item_id) for r in found} == want == {(0, 0), (1, 1), (3, 2), (4, 3)}
    assert all(r.coverage == 1 and not r.reparameterised for r in found)


def test_word_hashes_do_not_depend_on_where_a_word_stands(monkeypatch):
    text = "Aa b\tccé  aa\n" * 50
    whole = words.word_hashes(text)
    monkeypatch.setattr(words, "_SLICE", 16)
    assert (words.word_hashes(text) == whole).all() and len(np.unique(whole)) == 3
    assert len(words.shingles("a b", 4)) == 1 and not len(words.shingles(" \n", 4))
