"""Files against the library's ids of whole texts, and round trips of the coding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from scorebook.llm import token_files as tf
from tests.llm.conftest import ODD_TEXTS


def test_files_hold_the_ids_of_whole_texts(spark, documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, tf.VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(5)
    texts = [*ODD_TEXTS, " a", "a ", "a  b", "a \n b", "a\nb c\td", "x<|endoftext|> y", "it's don't 'll é漢字😀 1234"]
    texts += ["".join(rng.choices("ab .,'\n1é ", k=rng.randint(1, 60))) for _ in range(300)]
    texts += ["".join(rng.choices("a'sltve\u00a0\u3000\n\t 1é\x1c_.", k=40)) for _ in range(700)]
    ids = rng.sample(range(10_000), len(texts))
    tf.write(documents(texts, ids).repartition(4), path, str(tmp_path / "t"))
    rows, start = tf.read(spark, str(tmp_path / "t")).orderBy("doc_id").collect(), 0
    assert len(rows) == len(texts)
    for row, (doc, text) in zip(rows, sorted(zip(ids, texts))):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)
    tf.write(documents(["x"]).limit(0), path, str(tmp_path / "none"))
    assert tf.read(spark, str(tmp_path / "none")).count() == 0


def test_coding_round_trip():
    values = [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], [], list(range(0, 10**6, 997))]
    count = np.array([len(v) for v in values])
    control, data = tf.pack(np.concatenate(values).astype(np.uint32), np.append(0, np.cumsum(count)))
    assert [len(c) for c in control.to_pylist()] == (-(-count // 4)).tolist()
    assert tf.unpack(control, data, count).tolist() == [x for v in values for x in v]


def test_checksums_cover_all_ids(spark, documents, tokenizers_dir, tmp_path):
    texts = ["one two", None, "three", "one two"]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, tf.VOCABULARY))
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    rows = tf.store_documents(spark, str(tmp_path), tokenizers_dir).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
