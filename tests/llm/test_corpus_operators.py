"""Each corpus operator against a brute-force version on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import (
    chat,
    exact_copies,
    mixing,
    near_copies,
    packing,
    quality,
    repeated_passages,
    sharding,
    token_files,
    url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size int, rank string, shard string"


def made_up_texts():
    """Texts of invented words: copies, near copies, shared passages, empty and very long ones."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    passage, base = text(30), text(120).split(" ")
    texts = [None, None, "", " \n\t ", "one", "ONE", "a b c", "A b c", "<|endoftext|> x", "<|ENDOFTEXT|> x"]
    texts += [text(pick.randint(1, 90)) for _ in range(40)]
    texts += [f"{text(15)} {passage}\n{text(12)}" for _ in range(12)]
    texts += [passage.upper(), passage, f"{passage} {passage}", text(9000), "x" * 5000]
    for edits in range(20):
        copy = list(base)
        for _ in range(edits // 4):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    return texts + texts[40:50]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else "ba"[k % 2], 1, "x", "y") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    return {k: model.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_repeated_passages_leave_their_first_occurrence(documents, texts):
    seen, want = set(), {}
    for key, text in texts.items():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(run)
        want[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_near_copies_find_every_link(documents, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = near_copies.near_copies(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), label[k]) for k, s in sets.items()}


def test_exact_copies(documents, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[lower(text)].append(key)
    for row in exact_copies.exact_copies(documents).collect():
        text = lower(texts[row.doc_id])
        group = groups[text]
        assert tuple(row)[1:] == (min(group), max(group), len(group), hashlib.sha256(text.encode()).hexdigest())


def test_trie_keeps_strings_that_are_prefixes_of_others():
    trie = exact_copies.PatriciaTrie()
    strings = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abc", b""]
    for text in strings:
        trie.merge(text, (text, 1), lambda old, new: (old[0], old[1] + new[1]))
    assert dict(trie.values()) == dict(Counter(strings))


def test_packing_covers_every_id_once_in_few_sequences(documents, texts):
    ids = {k: [*x, 0] for k, x in expected_ids(texts).items()}
    rows = packing.pack_documents(documents, tokenizer("word_bpe_49k.json")).collect()
    found, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert crc(part) == r.ids_crc32 and r.start == 2048 * r.piece
        found[r.doc_id] += len(part)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == {k: len(x) for k, x in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    assert len(sequences) == -(-sum(map(len, ids.values())) // 2048)


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    path = f"{tmp_path}/ids"
    token_files.write_token_files(documents, path, tokenizer("word_bpe_49k.json"), end_id=2)
    got = {r.key: (r.start, list(r.ids)) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for key, ids in sorted(expected_ids(texts).items()):
        assert got[key] == (start, [*ids, 2])
        start += len(ids) + 1


def test_shards_are_full_and_move_little(documents, texts):
    shards = {n: {r.doc_id: (r.shard, r.slot) for r in sharding.shard_rows(documents, "doc_id", n).collect()} for n in (4, 5)}
    sizes = Counter(s for s, _ in shards[4].values())
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(shards[4].values()) == [(s, k) for s in range(4) for k in range(sizes[s])]
    assert sum(shards[4][k][0] != shards[5][k][0] for k in texts) < 0.6 * len(texts)


def test_mix_meets_targets(documents, texts):
    rows = mixing.mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts)
    sources = defaultdict(list)
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 2
        sources[r.source].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(s[0].target for s in sources.values()) == pytest.approx(1.5 * total)
    for found in sources.values():
        assert found[0].source_size == sum(r["size"] for r in found) >= found[0].target / 2 - 1e-6
        longest = max(r["size"] for r in found)  # whole copies of one that outweighs the rest can't come closer
        assert sum(r["size"] * r.copies for r in found) == pytest.approx(found[0].target, abs=20 if longest < 1000 else longest / 2)


def test_quality_measures_and_verdicts(spark):
    clean = "the word of a text is here and it was seen by all of them, said the one who knows.\nSome more for this."
    rows = [(k, " ".join(f"{w}{k}" if i % 3 else w for i, w in enumerate(clean.split())) + "\nend", None, 1, "", "") for k in range(40)]
    junk = [(100 + k, " ".join(f"w{k}x{i}###" for i in range(40)), None, 1, "", "") for k in range(8)]
    odd = [(200, None, None, 1, "", ""), (201, "", None, 1, "", ""), (202, "a b c d e f g " * 9 + "\nx\nx\n\n", None, 1, "", "")]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows + junk + odd, SCHEMA)).collect()}
    assert all(got[r[0]].kept for r in rows) and not any(got[r[0]].kept for r in junk + odd)
    assert (got[200].n_words, got[201].n_words) == (0, 0)
    assert (got[202].n_words, got[202].n_repeat_words, got[202].n_dup_lines, got[202].word_chars) == (65, 63, 1, 65)


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "b.com", "/x/"), ("allow", "a.b.com", "/x/")]
    want = {
        "http://B.com/x/1?q#f": ("b.com", "/x/1", "b.com/x/", "block"),
        "http://c.a.b.com/x/": ("c.a.b.com", "/x/", "a.b.com/x/", "allow"),
        "http://bb.com/x/": ("bb.com", "/x/", "com/", "allow"),
        "http://b.org": ("b.org", "", None, "allow"),
        "b.com/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(want)], "page_id bigint, url string, host string")
    assert [tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()] == list(want.values())


def test_filter_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(4000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%7'")
    cascade = url_rules.build_cascade(listed, universe)
    assert universe.where(url_rules.is_listed(cascade, F.col("key")) != F.expr("key like '%7'")).isEmpty()


def test_chats_read_back_exactly(spark):
    odd = [r"\### Assistant: </turn> ok", "#### </turn>\\", "", None, "<|endoftext|> é\n", "### x: y</turn>\n"]  # made up
    rows = [(c, t, ["user", "assistant", "a: #\\b", None][t % 4], odd[(c + t) % len(odd)]) for c in range(6) for t in range(5)]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    path = tokenizer("byte_bpe_50k.json")
    for r in chat.describe_conversations(chat.format_conversations(chats, path), path).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(x for role, x in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (5, len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_empty_tables_give_empty_results(spark, nothing, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    chats = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    token_files.write_token_files(nothing, f"{tmp_path}/none", path, end_id=2)
    results = [
        repeated_passages.remove_repeated_passages(nothing),
        near_copies.near_copies(nothing),
        exact_copies.exact_copies(nothing),
        packing.pack_documents(nothing, path),
        token_files.read_token_files(spark, f"{tmp_path}/none"),
        sharding.shard_rows(nothing, "doc_id", 3),
        mixing.mix_sources(nothing),
        quality.judge_documents(nothing),
        url_rules.judge_urls(nothing.withColumnRenamed("text", "url"), [("block", "com", "/")], key="doc_id"),
        chat.describe_conversations(chat.format_conversations(chats, path), path),
    ]
    assert [r.count() for r in results] == [0] * len(results)
