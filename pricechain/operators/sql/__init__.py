"""DuckDB SQL restating some summaries, used to test the Spark jobs by a second engine."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
