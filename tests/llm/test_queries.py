"""Test the corpus queries and pipeline against Parquet tables."""

import hashlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

import corpus_pipeline
from liftscope.llm import queries, queries_sql
from tests.llm.test_alignment import libraries, reference_alignment
from tests.llm.test_resampling import reference_resampling
from tests.llm.test_simhash import reference_connected_components, plain_simhash
from tests.llm.texts import edge_case_documents
from tests.support import (
    parametrize_queries,
    assert_same_rows,
    data_dir,
    to_pandas,
    run_sql,
)


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the test tables, injecting nulls into every non-ID column and keeping every other label."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "pages", "benchmark"):
        rows = pd.read_parquet(
            f"{data_dir('sf0.01')}/{name}.parquet", dtype_backend="pyarrow"
        )
        for column_index in range(1, len(rows.columns)):
            rows.iloc[column_index::61, column_index] = None
        rows[:: 1 + (name == "labels")].to_parquet(
            output_dir / f"{name}.parquet", index=False
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(tables_dir: str) -> pd.Series:
    return (
        pd.read_parquet(f"{tables_dir}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
        .sort_index()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, queries_sql.BASE_LICENSE_PHRASES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.rule_verdicts, queries_sql.BASE_TEXT_COUNTS),
    ],
    ids=["licenses", "urls", "counts"],
)
def test_exact_columns_match_sql(tables_dir, result, sql):
    expected = run_sql(sql, tables_dir)
    assert_same_rows(result.select(expected.column_names), expected)


@parametrize_queries(queries.quality_scores, queries.rule_verdicts)
def test_predictions_agree_with_held_out_labels(rows, texts):
    held_out = pd.read_parquet(f"{data_dir('sf0.01')}/labels.parquet")[1::2].merge(rows)
    eligible = held_out[held_out.doc_id.map(texts).str.split().str.len() >= 20]
    assert (eligible.kept == eligible.quality).groupby(
        eligible.quality
    ).mean().min() > 0.9
    assert eligible.kept[eligible.quality == 1].mean() > 0.99


@parametrize_queries(queries.near_duplicates)
def test_near_duplicates_match_brute_force(rows, texts):
    component_roots = reference_connected_components(
        pd.array(list(map(plain_simhash, texts)), "uint64").to_numpy(), 3
    )
    assert (
        rows.sort_values("doc_id").component_id.tolist()
        == texts.index[component_roots].tolist()
    )


@parametrize_queries(queries.sampled_pieces)
def test_all_documents_round_trip(rows, texts):
    assert rows.round_trip.all() and len(rows) == len(texts)


@parametrize_queries(queries.packed_sequences)
def test_sequences_are_nearly_full(rows, texts):
    assert (
        set(rows.doc_id) == set(texts.index)
        and rows.groupby("bin_id").length.sum().mean() > 0.99 * 2048
    )


@parametrize_queries(queries.packed_sequences)
def test_packing_preserves_all_tokens_and_separates_near_duplicates(rows, texts):
    component_roots = reference_connected_components(
        pd.array(list(map(plain_simhash, texts)), "uint64").to_numpy(), 3
    )
    assert (
        rows.groupby("doc_id").cluster.first().tolist()
        == texts.index[component_roots].tolist()
    )
    assert not rows[rows.length > 0].duplicated(["bin_id", "cluster"]).any()
    assert rows.groupby("doc_id").length.sum().tolist() == list(
        map(len, libraries()[1].encode(texts.tolist()))
    )


def test_packing_separates_near_duplicates_that_fit_in_one_sequence(
    spark, documents, tmp_path
):
    # Synthetic texts that differ only in their last word.
    near_duplicates = [
        f"{'the tide comes in again ' * 20}{last_word}"
        for last_word in ("today", "tonight", "slowly")
    ]
    documents([*near_duplicates, "something else entirely"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    bin_ids = (
        to_pandas(queries.packed_sequences(spark, str(tmp_path)))
        .sort_values("doc_id")
        .bin_id
    )
    assert bin_ids.head(3).nunique() == bin_ids.nunique() == 3


@parametrize_queries(queries.token_counts)
def test_token_counts_match_reference_tokenizer(rows, texts):
    counts = list(map(len, libraries()[1].encode(texts.tolist())))
    assert (
        rows.sort_values("doc_id").n_tokens.tolist() == counts
        and (rows.over_limit == (rows.n_tokens > 4096)).all()
    )


@parametrize_queries(queries.token_alignment)
def test_alignment_digests(rows, texts):
    for row, (*counts, groups) in zip(
        rows.sort_values("doc_id").values, reference_alignment(texts), strict=True
    ):
        assert list(row[1:]) == [
            *counts,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        ]


@parametrize_queries(queries.resampled_documents)
def test_resamples_ten_percent_with_benchmark_as_target(tables_dir, result, texts):
    target = pd.read_parquet(f"{tables_dir}/benchmark.parquet").text.fillna("")
    expected = reference_resampling(
        list(texts.items()), target, max_words=1, percent=10, seed=2024
    )
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == expected


def unpack_texts(sequences: pd.DataFrame) -> dict[int, str]:
    tokens_by_doc = defaultdict(list)
    pieces = (
        (piece, row.ids[piece["offset"] :])
        for row in sequences.itertuples()
        for piece in row.pieces
    )
    for piece, ids in sorted(pieces, key=lambda pair: pair[0]["start"]):
        tokens_by_doc[piece["doc_id"]] += ids[: piece["length"]].tolist()
    return {doc_id: libraries()[1].decode(ids) for doc_id, ids in tokens_by_doc.items()}


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tables_dir, tmp_path, monkeypatch, capsys
):
    calls, failing_divisors = [], []

    def make_stage(divisor: int) -> tuple:
        def filter_multiples(spark, docs, sf_dir):
            calls.append(divisor)
            return docs.where(
                f"doc_id % {0 if divisor in failing_divisors else divisor} = 0 AND doc_id BETWEEN 1 AND 60"
            )

        return f"by_{divisor}", filter_multiples

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage(2), make_stage(3), make_stage(5)]
    )
    corpus_pipeline.run(spark, tables_dir, str(tmp_path), resume=True)
    failing_divisors.append(3)
    with pytest.raises(Exception, match="BY_ZERO"):
        corpus_pipeline.run(spark, tables_dir, str(tmp_path))
    failing_divisors.clear()
    corpus_pipeline.main(
        ["--tables", tables_dir, "--output", str(tmp_path), "--resume"]
    )
    assert calls == [2, 3, 5, 2, 3, 3, 5]
    assert "by_5: 10 rows in, 2 out" in capsys.readouterr().out
    assert sorted(
        to_pandas(
            corpus_pipeline.run(spark, tables_dir, str(tmp_path), resume=True)
        ).doc_id
    ) == [30, 60]
    assert len(calls) == 7


@pytest.mark.parametrize("n_rows", [0, 9])
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, table, tables_dir, n_rows
):
    docs = edge_case_documents(table).limit(n_rows)
    *filter_outputs, packed = (
        stage(spark, docs, tables_dir).toArrow() for _, stage in corpus_pipeline.STAGES
    )
    assert {tuple(output.column_names) for output in filter_outputs} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    starts = [
        piece["start"] for pieces in packed["pieces"].to_pylist() for piece in pieces
    ]
    assert (
        filter_outputs[-1].num_rows == n_rows
        and starts.count(0) == docs.where("text != ''").count()
    )
