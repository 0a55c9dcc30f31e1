"""Test control dependence against a reference model based on control flow graph node removal."""

import contextlib
import inspect
from random import Random

from codeweft.operators.dominance import compute_control_dependence
from codeweft.operators.syntax import as_sources
from tests.models import programs as models
from tests.models.sources import parse_python_files
from tests.programs import generate_block, make_checkout, indent_block
from tests.support import assert_same_rows, collect_tuples

JUMP_STATEMENTS = (
    "pass",
    "pass",
    "f()",
    "return",
    "raise",
    "assert a",
    "break",
    "continue",
)
HANDWRITTEN_SOURCE = """\
def f():
    while a:
        try:
            if b:
                break
        finally:
            clean()
        step()
    return
    unreachable()
"""


def test_break_runs_finally_block_before_branching(spark):
    files_df, tables = make_checkout(spark, {"a.py": HANDWRITTEN_SOURCE})
    lines = {
        node.node_id: node.line_number for node in parse_python_files(tables)[0].nodes
    }
    actual = {
        lines[node_id]: (
            lines.get(idom),
            lines.get(ipdom),
            sorted(map(lines.get, controllers)),
        )
        for node_id, _, _, idom, ipdom, controllers in collect_tuples(
            compute_control_dependence(as_sources(files_df))
        )
    }
    assert actual == {
        2: (None, 9, [7]),
        3: (2, 4, [2]),
        4: (3, 7, [2]),
        5: (4, 7, [4]),
        7: (4, 9, [2]),
        8: (7, 2, [7]),
        9: (2, None, []),
    }


def test_random_and_real_programs_match_node_removal_model(spark):
    rng = Random(1)
    bodies = (
        generate_block(rng, 3, lambda: rng.choice(JUMP_STATEMENTS)) for _ in range(250)
    )
    sources = {
        f"{n}.py": f"async def f():\n{indent_block(body)}"
        for n, body in enumerate(bodies)
    }
    sources["real.py"] = inspect.getsource(contextlib)
    sources["chain.py"] = "def f():\n if a: pass\n" + " elif a: return\n" * 120
    files_df, tables = make_checkout(
        spark, sources | {"empty.py": "", "broken.py": "def f(:"}
    )
    assert_same_rows(
        compute_control_dependence(as_sources(files_df)),
        models.control_dependence(tables),
    )
