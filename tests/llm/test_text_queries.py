"""The text queries over whole tables against plain versions, and the pipeline on tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spendflow.llm import queries
from spendflow.sources.tables import read_table

SPACES = " \t\n\v\f\r"


@pytest.fixture(params=["sf0001", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def _texts(spark, root: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines_of_ten_documents_are_dropped(spark, tables):
    texts = _texts(spark, tables)
    keys = {k: [_lower(line.strip(SPACES)) for line in t.split("\n")] for k, t in texts.items()}
    held = Counter(key for own in keys.values() for key in set(own) if key)
    want = {}
    for k, text in texts.items():
        kept = [line for line, key in zip(text.split("\n"), keys[k], strict=True) if held[key] < 10]
        want[k] = (len(keys[k]), len(keys[k]) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = queries.recurring_lines_dropped(spark, tables).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == want and len(found) == len(want)


def test_every_document_is_packed_whole(spark, tables):
    bpe = Tokenizer.from_file(os.path.join(queries.tokenizer_dir(), "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in queries.packed_documents(spark, tables).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    texts = _texts(spark, tables)
    assert pieces.keys() == texts.keys()
    for k, text in texts.items():
        ids = np.array([*bpe.encode(text, add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(pieces[k], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_url_rules_equal_trying_each(spark, tables):
    for r in queries.url_verdicts(spark, tables).join(read_table(spark, tables, "pages").select("page_id", "url"), "page_id").collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (_lower(match[1]), match[2]) if match else ("", "")
        fitting = [x for x in queries.URL_RULES if ("." + host).endswith("." + x.host) and path.startswith(x.path)]
        rule = max(fitting, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")


def test_scores_cover_all_documents_and_tell_held_out_ones(spark, tables):
    ids = sorted(_texts(spark, tables))
    for query in (queries.toxicity_scores, queries.document_languages):
        found = sorted(query(spark, tables).collect(), key=lambda r: r.doc_id)
        assert [r.doc_id for r in found] == ids
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, tables):
    documents = read_table(spark, tables, "documents")
    docs, left = documents, set(_texts(spark, tables))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, tables), name)
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.dtypes == documents.dtypes and len(set(ids)) == len(ids) and set(ids) <= left
        assert name != "line_dedup" or set(ids) == left
        left = set(ids)
    assert left and {r.doc_id for r in corpus_pipeline.packing(spark, docs, tables).select("doc_id").collect()} == left
