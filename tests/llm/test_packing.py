import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from anemo.llm.packing import LexicalIndex, count_terms, fill_windows, pack_documents
from anemo.llm.tokens import WordTokenizer, vocabulary_path

ODD_TEXTS = [
    "", None, " \n ", "it's can't WE'LL 12ab <|endoftext|>x ...!? ?! İstanbul ΟΔΟΣ ǅ ß", "x \0 ab\0 日本 a　b a,,b x._ `a -- {|}",
    "á éÉ ÀÉ× ÷ ªº ŉ ſ K", "word " * 30000, "Hello, hello HELLO.", "a\x1cb\x85c d",
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(vocabulary_path())


def test_ids_match_the_tokenizer(plain):
    rng = np.random.default_rng(0)
    letters = np.array(list("abcXYZéßÖñ'.,!?-_09&|* \n\t"))
    texts = ODD_TEXTS + ["".join(rng.choice(letters, 60)) for _ in range(500)]
    fast = WordTokenizer(vocabulary_path())
    for _ in range(2):  # the second time from the cache
        ids, bounds = fast.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[bounds[i]: bounds[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text[:80])


def check_pieces(plain, rows, pieces):
    wanted = sorted((str(d), np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for d, t in rows)
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length and p.length > 0
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    if len({d for d, _ in rows}) == len(rows):
        found = []
        for doc, own in docs.items():
            own.sort(key=lambda p: p.start)
            assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
            assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}
            found.append((str(doc), b"".join(bytes(p.token_ids) for p in own)))
        assert sorted(found) == wanted
    else:
        assert sum(p.length for p in pieces) == sum(len(b) // 4 for _, b in wanted)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= 4096 and int(ends[-1]).bit_count() == 1
    return sequences


def test_stored_documents(spark, data_root, plain):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    pieces = pack_documents(docs).collect()
    sequences = check_pieces(plain, [(r.doc_id, r.text) for r in docs.collect()], pieces)
    assert sum(sum(p.length for p in s) == 4096 for s in sequences.values()) >= len(sequences) - 12


def test_odd_rows(spark, plain):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    check_pieces(plain, rows, pack_documents(docs).collect())
    check_pieces(plain, rows * 2, pack_documents(docs.unionAll(docs)).collect())
    assert pack_documents(docs.limit(0)).count() == 0


def test_neighbours_share_words():
    docs = [np.array([10 * (i % 3) + k for k in range(10)]) for i in range(12)]
    index = LexicalIndex(docs, np.ones(40), 10.0)
    for sequence in fill_windows([10] * 12, index, 40):
        assert len({doc % 3 for doc, _, _ in sequence}) == 1


def test_scores_match_bm25():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 30, n) for n in (5, 40, 12)]
    idf = rng.random(30)
    index = LexicalIndex(docs, idf, 20.0)
    for i, query in enumerate(docs):
        wanted = [sum(idf[t] * (f := np.sum(d == t)) * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(d) / 20)) for t in set(query)) for d in docs]
        assert index.scores(i) == pytest.approx(wanted)


def test_terms_are_counted_without_room_for_the_vocabulary():
    for ids in ([], [7], [2**32 - 1, 5, 0, 5, 2**32 - 1, 5]):
        terms, often = count_terms(np.array(ids, "<u4"))
        assert list(zip(terms.tolist(), often.tolist())) == sorted((i, ids.count(i)) for i in set(ids))


def test_vocabulary_folder_is_a_parameter(tmp_path):
    assert os.path.dirname(vocabulary_path(str(tmp_path))) == str(tmp_path)


def test_related_documents_meet_wherever_they_are_stored(spark):
    topics = ["apple", "river", "music", "stone"]
    docs = spark.createDataFrame([(i, f"{topics[i % 4]} " * 99) for i in range(400)], "doc_id long, text string").repartition(5)
    sequences = defaultdict(set)
    for p in pack_documents(docs, window=1024, shard_tokens=10000).collect():
        sequences[p.sequence_id].add(p.doc_id % 4)
    assert sum(len(found) == 1 for found in sequences.values()) >= 0.8 * len(sequences)


def test_spans_keep_training_order_and_passes_apart(spark, tmp_path):
    rows = [(i % 200, f"text number {i % 200} " * 20) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").limit(0).write.parquet(str(tmp_path / "none"))
    spark.sparkContext.parallelize(rows, 7).toDF("doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    sequences = defaultdict(list)
    for p in pack_documents(spark.read.parquet(str(tmp_path / "docs")), spans=4).collect():
        sequences[p.sequence_id] += [p.doc_id] if p.start == 0 else []
    assert all(len(set(docs)) == len(docs) for docs in sequences.values())
    order = [doc // 100 for _, docs in sorted(sequences.items()) for doc in docs]
    assert order == [0] * 100 + [1] * 100 + [0] * 100 + [1] * 100
    assert pack_documents(spark.read.parquet(str(tmp_path / "none")), spans=4).count() == 0
