"""Line dedup, quotations and archives on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import time

from signalyard.llm import archives
from signalyard.llm.line_dedup import common_blocks, cut_repeated_blocks, longest_rising, scattered_parts
from signalyard.llm.quotations import reply_conversations


def test_longest_rising_run():
    rng = random.Random(1)
    for _ in range(100):
        values = [rng.randrange(8) for _ in range(rng.randrange(9))]
        best = max(
            (sum(1 << i & m > 0 for i in range(len(values))) for m in range(1 << len(values))
             if (run := [v for i, v in enumerate(values) if m >> i & 1]) == sorted(set(run))), default=0)
        found = longest_rising(values)
        assert len(found) == best and [values[i] for i in found] == sorted({values[i] for i in found})


def test_lines_out_of_order_are_no_block():
    assert common_blocks([0, 1, 2], [7, 7, 7], [4, 5, 6], [9, 9, 9], 20) == [[0, 2, 27]]
    assert common_blocks([0, 1, 2], [7, 7, 7], [6, 5, 4], [9, 9, 9], 20) == []


def test_passages_that_changed_places_are_blocks():
    # Each lacks every other line of the first holder.
    places = [20, 22, 24, 26, 0, 2, 4]
    lines = [0, 1, 2, 3, 5, 6, 7]
    assert common_blocks(lines, 7 * [7], places, 7 * [9], 20) == [[0, 3, 36], [5, 7, 27]]


def test_many_passages_that_changed_places():
    # 5,000 passages in reverse order, each lacking every other line of the first holder.
    places = [20 * passage + 2 * i for passage in reversed(range(5000)) for i in range(10)]
    start = time.process_time()
    found = common_blocks(range(50_000), 50_000 * [7], places, 50_000 * [9], 20)
    assert {line for first, last, _ in found for line in range(first, last + 1)} == set(range(50_000))
    assert time.process_time() - start < 10


def test_the_later_document_loses_the_passage(spark):
    passage = " ".join(f"Sentence number {i} has these words." for i in range(8))
    rows = [
        (3, f"Own start of three here.\nMore of it. {passage} Own end.", "x"), (1, f"First. {passage}\nLast words.", "x"),
        (4, "Own text.", "x"), (5, "", "x"), (6, None, "x"), (None, passage, "x"), (7, passage, "x"), (7, passage, "x"), (8, "Last words.", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut_words string")
    found = sorted((str(r.doc_id), r.text, r.cut_words) for r in cut_repeated_blocks(docs).collect() if r.text != "")
    left = {(d, t) for d, t, _ in found}
    assert ("3", "Own start of three here.\nMore of it. Own end.") in left
    assert ("1", rows[1][1]) in left and ("None", passage) in left and ("6", None) in left and ("8", "Last words.") in left
    assert cut_repeated_blocks(docs).where("doc_id = 7 AND text = '' AND cut_words = 48").count() == 2
    assert cut_repeated_blocks(docs.limit(0)).count() == 0


def test_copies_that_repeat_their_lines_are_cut(spark):
    twice = "\n".join(2 * [f"Line number {i} of a text that is there twice." for i in range(3)])
    once = " ".join(f"Sentence number {i} has these words." for i in range(5))
    refrain = "\n".join(f"Verse {i} has its own words here.\nAnd this refrain comes again and again." for i in range(4))
    rows = [(1, twice), (2, twice), (3, once), (4, f"{once}\nOwn words.\n{once}"), (5, refrain), (6, f"Own start.\n{refrain}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text.strip(), r.cut_words) for r in cut_repeated_blocks(docs).collect()}
    assert found == {1: (twice, 0), 2: ("", 60), 3: (once, 0), 4: ("Own words.", 60), 5: (refrain, 0), 6: ("Own start.", 56)}


def test_every_long_passage_of_an_earlier_document_goes():
    rng = random.Random(2)
    for _ in range(300):
        texts = [[rng.randrange(5) for _ in range(rng.randrange(1, 12))] for _ in range(3)]
        words, first = [1, 2, 5, 7, 12], {}
        for d, text in enumerate(texts):
            for place, content in enumerate(text):
                first.setdefault(content, (d, place))
        rows = [[range(len(t)), *zip(*(first[c] for c in t)), [words[c] for c in t]] for t in texts]
        parts = [scattered_parts(*row, 10) for row in rows]
        for d, text in enumerate(texts):
            earlier = [x for x in zip(*rows[d]) if x[1] != d]
            blocks = common_blocks(*zip(*earlier), 10) if earlier else []
            known = {part[4] for e in range(d) for part in parts[e]}
            cut = {i for a, b, *_ in [*blocks, *(p for p in parts[d] if p[4] in known)] for i in range(a, b + 1)}
            for i in range(len(text)):
                for j in range(i + 1, len(text) + 1):
                    passage = text[i:j]
                    if sum(words[c] for c in passage) >= 10 and any(t[k : k + j - i] == passage for t in texts[:d] for k in range(len(t))):
                        assert cut.issuperset(range(i, j))


def test_replies_follow_what_they_quote(spark):
    # Made-up messages.
    rows = [
        (1, 0, "ann", "Shall we meet?\nOn Monday or later"), (1, 1, "ben", "> Shall we  MEET?\nYes, on Monday"),
        (1, 2, "eve", "> On Monday or later\nRather later"), (1, 3, "ann", "> > Shall we meet?\n> Yes, on Monday\n\nGood."),
        (1, 4, "dan", "> nobody wrote this\nHello"), (2, 0, "ann", "> Shall we meet?\nWrong mailbox"),
        (None, None, None, None), (2, None, "x", ""), (1, 1, "ben", "> Shall we  MEET?\nYes, on Monday"),
    ]
    found = reply_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(rows)
    by = {(r.conv_id, r.turn): r for r in found}
    assert [by[1, t].parent_turn for t in range(5)] == [None, 0, 0, 1, None]
    assert [by[1, t].reply_level for t in range(5)] == [0, 1, 1, 2, 0]
    assert by[1, 3].text == "Good." and by[1, 3].position == 4 and by[2, 0].parent_turn is None
    assert sorted(r.position for r in found if (r.conv_id, r.first_turn) == (1, 0)) == [0, 1, 2, 3, 4]


def test_recurring_lines_answer_the_latest_writer(spark):
    # Made-up messages.
    rows = [
        (1, 1, "ann", "OK"), (1, 2, "ben", "Yes\nBest regards, Ben"), (1, 5, "eve", "Yes\nBest wishes, Eve"), (1, 6, "ben", "No\nBest regards, Ben"),
        (1, 9, "dan", "OK"), (1, 10, "ann", "> OK\nOK"), (1, 11, "eve", "> Yes\n> Best regards, Ben\nGood"),
        (1, 25_000, "eve", "> OK\nFine"), (1, 25_001, "ben", "OK"), (1, 25_002, "ann", "> OK\nLate"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parents = {r.turn: r.parent_turn for r in reply_conversations(messages).collect() if r.parent_turn is not None}
    assert parents == {10: 9, 11: 2, 25_000: 10, 25_002: 25_001}


def test_long_reply_chain_and_no_messages(spark):
    rows = [(1, t, "u", f"> line {t - 1}\nline {t}") for t in range(40)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r.reply_level for r in reply_conversations(messages).orderBy("turn").collect()] == list(range(40))
    assert reply_conversations(messages.limit(0)).count() == 0


def test_archives_return_every_payload(spark, scratch_dir):
    long = "long page é " * 200
    payloads = [None, "", "short", "short", long, long, long, "WARC/1.0\r\n\r\nWARC/1.0\r\nWARC-Type: x\r\n" * 50, "ends in WARC/1.0", "\r\n\r\n"]
    rows = [(i, None if i == 4 else f"http://example.com/ü {i}\r\nx: y", p, "x") for i, p in enumerate(payloads)] + [(None, None, long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    for chunk in (7, 1 << 20):
        archives.write_archives(pages.repartition(2), f"{scratch_dir}/{chunk}", chunk)
        found = archives.payload_records(archives.read_chunks(spark, f"{scratch_dir}/{chunk}")).collect()
        got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found}
        assert len(found) == len(rows)
        for page_id, _, html, _ in rows:
            raw = (html or "").encode()
            revisit = page_id in (4, 5)
            assert got[page_id] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", 6 if revisit else None)
    repeated = spark.createDataFrame([(7, "u", long)] * 3 + [(8, "u", "short")] * 2 + [(9, "u", long)], "page_id long, url string, html string")
    for chunk, parts in ((7, 1), (7, 4), (1 << 20, 1), (1 << 20, 4)):
        archives.write_archives(repeated.repartition(parts), f"{scratch_dir}/repeated-{chunk}-{parts}", chunk)
        found = archives.payload_records(archives.read_chunks(spark, f"{scratch_dir}/repeated-{chunk}-{parts}")).collect()
        assert sorted((r.page_id, r.payload_bytes, r.refers_to) for r in found) == [(7, len(long.encode()), 9)] * 3 + [(8, 5, None)] * 2 + [(9, len(long.encode()), None)]
    archives.write_archives(repeated.where("page_id = 7"), f"{scratch_dir}/same", 7)
    found = archives.payload_records(archives.read_chunks(spark, f"{scratch_dir}/same")).collect()
    assert [(r.payload_bytes, r.payload_digest) for r in found] == [(len(long.encode()), hashlib.sha1(long.encode()).hexdigest())] * 3
    archives.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert archives.payload_records(archives.read_chunks(spark, f"{scratch_dir}/none")).count() == 0
