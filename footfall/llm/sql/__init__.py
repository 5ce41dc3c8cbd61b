"""Reference implementations of the corpus queries in plain DuckDB SQL, used by the tests."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
