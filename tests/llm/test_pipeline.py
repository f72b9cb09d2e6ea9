import random
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from larder.jobs import get_area_jobs
from larder.llm.rows import checkpoint_rows
from larder.sources.tables import literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, docs_df, benchmark_items: list[tuple]) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    literal_table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_expected_document(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(rng, 200, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["en", "de"] * 15)
    ]
    question = generate_text(rng, 30)
    injected_rows = [
        (100, "1234 ..."),
        (101, clean_rows[0][1].upper()),
        (102, clean_rows[2][1] + " the"),
        (103, f"{question} on"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + injected_rows + make_edge_case_rows())
    )
    data_dir = write_corpus(spark, tmp_path, docs_df, [(1, question)])

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    remaining_ids = {row[0] for row in clean_rows + injected_rows}
    for (_, stage), removed_id in zip(filter_stages, (100, 0, 102, 103), strict=True):
        filtered_df = checkpoint_rows(stage(spark, docs_df, data_dir))
        remaining_ids.remove(removed_id)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(
            row.doc_id for row in filtered_df.where("doc_id < 1000").collect()
        ) == sorted(remaining_ids)
        docs_df = filtered_df
    before = docs_df.collect()
    after = mix_stage(spark, docs_df, data_dir).collect()
    assert all(row.n_chars == len(row.text) for row in after)
    assert (
        abs(
            sum(row.taken for row in after)
            - sum(len(tokenize_on_whitespace(row.text)) for row in before)
        )
        <= 2
    )


def test_jobs_and_pipeline_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents(spark, []), [])
    jobs = [corpus_pipeline.run, *get_area_jobs("llm").values()]
    with ThreadPoolExecutor(5) as pool:
        assert (
            list(
                pool.map(lambda job: job(spark.newSession(), data_dir).collect(), jobs)
            )
            == [[]] * 10
        )
