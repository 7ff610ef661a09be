"""End-to-end tests for the corpus pipeline and the CLI."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from candleworks.llm.__main__ import main
from candleworks.llm.inputs import CORPUS_SCHEMAS, read_table
from candleworks.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.corpora import generate_text
from tests.llm.test_packing import count_sequences
from tests.support import make_dataframe


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {i: generate_text(i, 3000 if i == 1 else 60 + 5 * i) for i in range(60)}
    spam = {100 + i: f"#{i} $$ buy " * (5 + i) for i in range(30)}
    item = generate_text("item", 30)
    duplicates_and_leak = {
        200: clean[0].replace(" ", "  ", 1),
        201: clean[1] + " more",
        202: f"{generate_text('host', 80)} {item}",
    }
    # The password is a fake test credential.
    with_secret = {
        300: f"{generate_text('before', 80)} password=hunter2hunter2 {generate_text('after', 80)}"
    }
    corpus = clean | spam | duplicates_and_leak | with_secret
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in corpus.items()
        ],
        "labels": [
            (doc_id, int(doc_id in clean), 0) for doc_id in clean | spam if doc_id % 3
        ],
        "benchmark": [(0, item), (1, generate_text("unused item", 30))],
    }
    for name, rows in tables.items():
        make_dataframe(spark, CORPUS_SCHEMAS[name], rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == clean | {
        300: with_secret[300].replace("hunter2hunter2", "[REDACTED]")
    }
    assert (
        count_sequences(pieces, 2048)
        <= sum(map(len, tokens_by_doc.values())) // 2048 + 2
    )


def test_cli_writes_query_output(spark, sample_dir, tmp_path, capsys):
    main(
        ["url_verdicts", "--input", sample_dir, "--output", f"{tmp_path}/verdicts"],
        spark,
    )
    assert json.loads(capsys.readouterr().out) == {
        "rows": read_table(spark, sample_dir, "pages").count()
    }
    assert {
        row.verdict for row in spark.read.parquet(f"{tmp_path}/verdicts").collect()
    } == {"allow", "block"}
