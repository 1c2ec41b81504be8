"""The web archive, shards and chat trees: exact round trips of small tables."""

import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from courtside.llm import chat_tree, shards, warc_archive


def test_archive_gives_back_every_page(spark, shared_folder):
    big, other = "<p>é" + "x" * 200, "<p>\r\n\r\nWARC/1.1\r\n" + "y" * 200
    # Made-up pages: copies, a missing id, address and body, and a repeated row.
    pages = [(5, "http://a/5", big, 1), (2, "http://a/2\nX: y", big, 1), (9, None, big, 1),
             (7, "u", "short", 1), (8, "u", "short", 1), (1, "u", None, 1), (3, "u", "", 1),
             (None, "u", big, 1), (4, "u", other, 1), (4, "u", other, 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, size int")
    folder = f"file://{shared_folder}/archive"
    warc_archive.write_archive(df, folder)
    rows = warc_archive.read_records(spark, folder).collect()
    assert len(rows) == len(pages)
    assert sorted((str(r.page_id), bytes(r.payload)) for r in rows) == sorted(
        (str(i), (html or "").encode()) for i, _, html, _ in pages)
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in rows}
    assert kinds == {2: ("response", None), 5: ("revisit", 2), 9: ("revisit", 2),
                     7: ("response", None), 8: ("response", None), 1: ("response", None),
                     3: ("response", None), None: ("response", None), 4: ("response", None)}
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() for r in rows)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    warc_archive.export_warc(spark, folder, f"file://{shared_folder}/warc")
    data = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{shared_folder}/warc/part*")))
    seen = 0
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        length = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert head.startswith(b"WARC/1.1\r\n") and data[length:length + 4] == b"\r\n\r\n"
        data, seen = data[length + 4:], seen + 1
    assert seen == len(pages)


def test_an_empty_archive_can_be_read(spark, shared_folder):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc_archive.write_archive(none, f"file://{shared_folder}/a")
    assert warc_archive.read_records(spark, f"file://{shared_folder}/a").count() == 0


def records(spark, n):
    return spark.range(n).select(
        F.when(F.col("id") > 0, F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 97 == 0, 5000).otherwise(F.col("id") % 50 + 1).cast("long")
        .alias("size")).withColumn("virtual_slot", shards.virtual_slot(F.col("doc_id"), 256))


def test_shards_are_even_and_few_slots_move(spark, shared_folder):
    rows = records(spark, 6000)
    sizes = shards.slot_sizes(rows, 256).cache()
    assert sizes.count() == 256
    first = shards.rebalanced(sizes, 4)
    shards.save_map(first, f"file://{shared_folder}/map", 0)
    first = shards.load_map(spark, f"file://{shared_folder}/map", 0)
    load = lambda m: sorted(r.b for r in m.join(sizes, "virtual_slot").groupBy("shard").agg(
        F.sum("bytes").alias("b")).collect())
    assert len(load(first)) == 4 and max(load(first)) - min(load(first)) < 0.02 * max(load(first))
    again = shards.rebalanced(sizes, 5, first)
    assert again.count() == 256 and len(load(again)) == 5
    assert max(load(again)) - min(load(again)) < 0.05 * max(load(again))
    moved = again.join(first.withColumnRenamed("shard", "old"), "virtual_slot").where("shard != old")
    sent = moved.join(sizes, "virtual_slot").agg(F.sum("bytes")).first()[0]
    assert sent < 0.25 * sum(load(first))
    placed = shards.placed(rows, first, sizes, "doc_id").collect()
    assert len(placed) == 6000
    for shard in range(4):
        own = sorted(r.position for r in placed if r.shard == shard)
        assert own == list(range(len(own)))


def test_no_records_still_give_a_map(spark):
    sizes = shards.slot_sizes(records(spark, 0), 256)
    assert shards.rebalanced(sizes, 4).count() == 256


CONTROL = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "<\\|end|> <\\\\|", "<<SYS>>", "<s"]


@pytest.mark.parametrize("text", [*CONTROL, "\\", "a<b [x]", "<<|", "[\\\\INST]"])
def test_escaping_is_reversed_and_hides_control_strings(text):
    hidden = chat_tree.escaped(text)
    assert chat_tree.unescaped(hidden) == text
    assert not any(mark in hidden for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<"))


def test_chat_trees_share_turns_and_give_back_conversations(spark, tokenizers_dir):
    # Made-up turns, some of them control strings, a missing role and text, and ties.
    start = [(0, "system", "Be brief. é"), (1, "user", CONTROL[0])]
    talks = {i: [*start, (2, "assistant", CONTROL[i % 5]), (3, "user", f"more {i // 5}")]
             for i in range(40)}
    talks[100] = [(0, "user", "x"), (0, "assistant", None), (None, None, "first"), (5, "user", "x"),
                  (5, "user", "x")]
    talks[101] = [(i, "assistant" if i % 2 else "user", f"turn {i} " * 9) for i in range(400)]
    talks[102] = start[:1]
    rows = [(i, *turn, "extra") for i, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    file = f"{tokenizers_dir}/byte_bpe_50k.json"
    trees = chat_tree.prefix_trees(df.repartition(3), file).cache()
    got = {r.conv_id: r for r in chat_tree.read_conversations(trees, file).collect()}
    assert set(got) == set(talks)
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")
    for i, turns in talks.items():
        expected = [(r or "", t or "") for _, r, t in sorted(turns, key=key)]
        assert [(t.role, t.text) for t in got[i].turns] == expected
        assert got[i].learned == "".join(t for r, t in expected if r == "assistant")
    stored = sum(len(r.turns) for r in trees.collect())
    assert stored < sum(map(len, talks.values())) - 60
    for tree in trees.collect():
        for turn in tree.turns:
            assert turn.position == sum(a.end - a.start for a in turn.attends)
            assert all(a.end <= turn.start for a in turn.attends)
    assert chat_tree.prefix_trees(df.limit(0), file).count() == 0
