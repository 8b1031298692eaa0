"""Results are unchanged when tasks are retried after processing all rows and writing their files."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tallyfx.llm import language_id, language_model, near_duplicates, repeats, tasks
from tests.llm.corpora import SYLLABLES, documents, apply_random_edits, generate_text

JOBS = {
    language_id: lambda docs: language_id.train_language_identifier(docs).identify(
        docs
    ),
    language_model: lambda docs: language_model.train_kneser_ney(docs).score(docs),
    near_duplicates: near_duplicates.near_duplicate_groups,
    repeats: repeats.remove_repeats,
}


def fail_first_task_attempt(df, marker_dir: Path):
    """Pass rows through, but make each task's first attempt write a marker file and fail after its last row."""

    def yield_then_fail_once(batches):
        yield from batches
        task_context = TaskContext.get()
        if not task_context.attemptNumber():
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize("module", JOBS, ids=lambda module: module.__name__)
def test_task_retries_are_idempotent(spark, monkeypatch, tmp_path, module):
    rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    docs = documents(
        spark,
        rows
        + [
            (100 + n, apply_random_edits(text, n, 1), lang)
            for n, text, lang in rows[:8]
        ],
    )
    expected_rows = sorted(JOBS[module](docs).collect())

    monkeypatch.setattr(
        module,
        "per_group",
        lambda *args: fail_first_task_attempt(tasks.per_group(*args), tmp_path),
    )
    assert sorted(JOBS[module](docs).collect()) == expected_rows
    assert any(tmp_path.iterdir())
