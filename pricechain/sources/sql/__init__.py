"""DuckDB SQL restating some jobs' results, used to test the Spark jobs by a second engine."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    """SQL text of `<name>.sql`, with included statements expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    if "__INGEST_RELEASES__" in text:
        text = text.replace("__INGEST_RELEASES__", load("ingest_releases"))
    if "__VALIDATE_PAYLOADS__" in text:
        text = text.replace("__VALIDATE_PAYLOADS__", load("validate_payloads"))
    return text
