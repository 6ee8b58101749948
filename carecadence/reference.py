"""DuckDB reference SQL of the queries, kept as ``.sql`` files beside the code they check.

Each file states what one query returns over the landed tables, registered as views under
their own names, with the run parameters written in (reporting date 2025-01-15, check time
2025-02-08 00:00:00). A file whose first line is ``-- model: engagement_model`` reads the
common table expressions of ``operators/engagement_model.sql``, the plain-SQL model of the
whole build. The tests run the SQL in DuckDB and compare the results with Spark's.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_MODEL_NAME = "engagement_model"
_MODEL_MARK = f"-- model: {_MODEL_NAME}"


def _compose(text: str, model: str) -> str:
    if not text.startswith(_MODEL_MARK):
        return text
    body = text[len(_MODEL_MARK) :].lstrip("\n")
    return f"WITH\n{model}\n{body}"


def model_sql() -> str:
    return (_PACKAGE / "operators" / f"{_MODEL_NAME}.sql").read_text()


def with_model(body: str) -> str:
    """``body`` (a SELECT, optionally preceded by more ``, name AS (...)`` expressions) on top
    of the model's common table expressions."""
    return _compose(f"{_MODEL_MARK}\n{body}", model_sql())


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one entry per ``.sql`` file of the package."""
    model = model_sql()
    return {
        p.stem: _compose(p.read_text(), model)
        for p in sorted(_PACKAGE.rglob("*.sql"))
        if p.stem != _MODEL_NAME
    }
