"""Helpers for generating random Python programs and loading them into test tables."""

import textwrap

from codeweft import schemas
from tests.models.terms import Row
from tests.samples import REPO_ID
from tests.support import make_df

_COMPOUND_HEADERS = (
    ("if a:",),
    ("if a:", "elif b:", "else:"),
    ("while True:",),
    ("for x in a:", "else:"),
    ("async with a as b:",),
    ("try:", "except A:", "except B:"),
    ("try:", "finally:"),
    ("try:", "except* A:", "else:", "finally:"),
    ("case 1:", "case _:"),
    ("def inner(a):",),
    ("class Inner:",),
)


def indent_block(text):
    return textwrap.indent(text, " ")


def generate_block(rng, depth, make_statement):
    """Generate a block nested up to ``depth``, using ``make_statement`` for simple statements."""
    statements = []
    for _ in range(rng.randint(1, 3)):
        if depth and rng.random() < 0.5:
            headers = rng.choice(_COMPOUND_HEADERS)
            text = "".join(
                f"{header}\n{indent_block(generate_block(rng, depth - 1, make_statement))}"
                for header in headers
            )
            statements.append(
                f"match a:\n{indent_block(text)}" if text.startswith("case") else text
            )
        else:
            statements.append(f"{make_statement()}\n")
    return "".join(statements)


def make_checkout(spark, sources):
    """Return a files DataFrame and reference model tables for a path-to-source mapping."""
    rows = [
        Row(repo_id=REPO_ID, file_path=path, content=sources[path].encode())
        for path in sources
    ]
    return make_df(spark, rows, schemas.REPO_FILES), Row(repo_files=rows)
