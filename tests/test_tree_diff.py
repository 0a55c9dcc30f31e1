"""Test that tree diffs report statement-level changes and ignore the position shifts they cause."""

from random import Random

from codeweft import schemas
from codeweft.operators.tree_diff import (
    longest_common_subsequence,
    compute_tree_changes,
)
from tests.models import programs as models
from tests.models.terms import Row, group_by
from tests.programs import generate_block, make_checkout
from tests.samples import REPO_ID, START_TIME
from tests.support import assert_same_rows, make_df, collect_tuples

FIRST, SECOND = "root.body[0]", "root.body[1]"
# Maps each (old source, new source) pair to its expected changes.
CASES = {
    ("a\nb\nc", "new\na\nb\nc"): {("insert", "Expr", "", FIRST)},
    ("def f(): 1\na\nb", "a\nb\ndef f():\n\n  1"): {
        ("move", "FunctionDef", FIRST, "root.body[2]")
    },
    ("x = (1)", "# A note.\nx = 0x1"): set(),
    ("x = 1", "x = 1.0"): {("update", "Assign", FIRST, FIRST)},
    ("x = 1", "x = True"): {("update", "Assign", FIRST, FIRST)},
    ("x = 0x" + "f" * 5000, "x = '\\ud800'"): {("update", "Assign", FIRST, FIRST)},
    ("def f(): 1", "def g(): 1"): {
        ("delete", "FunctionDef", FIRST, ""),
        ("insert", "FunctionDef", "", FIRST),
    },
    ("if a:\n b\n import c", "if a:\n b\nimport c"): {
        ("update", "If", FIRST, FIRST),
        ("move", "Import", f"{FIRST}.body[1]", SECOND),
    },
}


def changes_of(spark, histories):
    files_df, tables = make_checkout(
        spark, {f"{n}.py": revisions[0] for n, revisions in enumerate(histories)}
    )
    edits = [
        (f"{n}.py", source)
        for n, revisions in enumerate(histories)
        for source in revisions[1:]
    ]
    tables["file_edits"] = [
        Row(
            zip(
                schemas.FILE_EDITS,
                (edit_id, REPO_ID, path, START_TIME, source.encode()),
            )
        )
        for edit_id, (path, source) in enumerate(edits)
    ]
    return (
        compute_tree_changes(
            files_df, make_df(spark, tables.file_edits, schemas.FILE_EDITS)
        ),
        tables,
    )


def test_edits_produce_minimal_statement_changes(spark):
    changes_by_edit = group_by(collect_tuples(changes_of(spark, list(CASES))[0]), 0)
    assert [{row[2:] for row in changes_by_edit[n]} for n in range(len(CASES))] == list(
        CASES.values()
    )


def test_random_histories_match_reference_model(spark):
    rng, histories = Random(1), []
    for _ in range(60):
        blocks = [
            generate_block(rng, 2, lambda: rng.choice(["a", "b", "x = 1", "pass"]))
            for _ in range(5)
        ]
        sources = ["".join(rng.choices(blocks, k=rng.randrange(5))) for _ in range(3)]
        histories.append(rng.choices([*sources, "broken("], k=5))
    result_df, tables = changes_of(spark, histories)
    assert_same_rows(result_df, models.revision_tree_changes(tables))


def test_longest_common_subsequence_breaks_ties_by_earliest_match():
    rng = Random(2)
    for _ in range(1500):
        old, new = (rng.choices("abcd", k=rng.randrange(11)) for _ in range(2))
        assert list(
            longest_common_subsequence(old, new)
        ) == models.smallest_longest_common_subsequence(old, new)


def test_longest_common_subsequence_handles_long_inputs():
    old = list(range(20_000))
    assert len(list(longest_common_subsequence(old, old[5:] + old[:5]))) == len(old) - 5
