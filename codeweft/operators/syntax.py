"""Parse source files into a flat table of AST node occurrences.

This is the only module that needs Python's parser. IDs, labels, edges and totals are all
derived from the table in Spark.
"""

import ast
import gc
import hashlib
import time
import warnings
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from codeweft import schemas
from codeweft.functions import identity
from codeweft.functions.times import current_time
from codeweft.session import estimate_scan_bytes, estimate_task_count

SNIPPET_LENGTH = 120
SOURCE_BYTES_PER_TASK = 16 << 20
# Approximate compression ratio of source code in Parquet.
_COMPRESSION_RATIO = 4
_ROWS_PER_BATCH = 10_000
_GC_ALLOCATION_THRESHOLD = 200_000

# Identifies one parse of one file. Each group comes from a single input row, which bounds its size.
REVISION_KEY = ("file_id", "revision")
SOURCE_COLUMNS = ("revision", *schemas.PROVENANCE, "file_size_bytes")
# AST fields that hold lists of statements, handlers or match cases, in source order.
BLOCK_FIELDS = ("body", "handlers", "orelse", "finalbody", "cases")

_OUTCOME_FIELDS = {"parse_duration_ms": "DOUBLE", **schemas.ERROR_PAYLOAD}
_OCCURRENCE_FIELDS = {
    "outcome": schemas.to_struct_type(_OUTCOME_FIELDS),
    "structural_path": "STRING",
    "node_type": "STRING",
    # Equal for two subtrees if and only if they are identical apart from source positions.
    "subtree_hash": "BINARY",
    # The statement count for each of ``BLOCK_FIELDS``; null for node types without blocks.
    "block_lengths": "ARRAY<INT>",
    "parent_path": "STRING",
    "parent_type": "STRING",
    # The ``name_context`` of the parent.
    "parent_context": "STRING",
    "depth": "INT",
    # Ancestors that have a body or are comprehensions, formatted as "0:Module,1:FunctionDef".
    "enclosures": "STRING",
    # The nearest enclosing function or class.
    "scope_name": "STRING",
    # The nearest enclosing function, or the node itself if it is a function.
    "function_path": "STRING",
    "function_type": "STRING",
    "field_name": "STRING",
    "list_index": "INT",
    # The type of the previous sibling in the same list.
    "previous_type": "STRING",
    "node_name": "STRING",
    "name_context": "STRING",
    "operand_name": "STRING",
    "declared_names": "ARRAY<STRING>",
    **schemas.SPAN_FIELDS,
    "code_snippet": "STRING",
}
# Columns used to derive node IDs; present in every syntax table.
_IDENTITY_COLUMNS = (
    *REVISION_KEY,
    "repo_id",
    "file_path",
    "structural_path",
    "node_type",
)
# Columns required to build nodes, edges and events.
GRAPH_COLUMNS = frozenset(
    {*SOURCE_COLUMNS, *_OCCURRENCE_FIELDS}
    - {
        "subtree_hash",
        "block_lengths",
        "parent_context",
        "enclosures",
        "declared_names",
    }
)

_NULL_NODE_VALUES = (None,) * (len(_OCCURRENCE_FIELDS) - 1)
_NULL_LOCATION_VALUES = (None,) * (len(schemas.SPAN_FIELDS) + 1)
_FUNCTION_TYPES = frozenset(schemas.FUNCTION_TYPES)
_SCOPE_TYPES = _FUNCTION_TYPES | {"ClassDef"}
_STATEMENT_CLASSES = (
    ast.Module,
    ast.ExceptHandler,
    ast.match_case,
    *ast.stmt.__subclasses__(),
)
_TYPES_WITH_BLOCKS = frozenset(
    cls.__name__ for cls in _STATEMENT_CLASSES if {*cls._fields} & {*BLOCK_FIELDS}
)
_SKELETON_TYPES = frozenset(
    [cls.__name__ for cls in _STATEMENT_CLASSES]
    + ["Name", "NamedExpr", "arg", "alias", "MatchAs", "MatchStar", "MatchMapping"]
)
# Scalar fields hold no child nodes; token fields hold only operators or a name's context.
_SCALAR_FIELDS = frozenset(
    {"id", "attr", "arg", "asname", "module", "level", "type_comment"}
)
_TOKEN_FIELDS = frozenset({"ctx", "op", "ops"})
_get_span = attrgetter("lineno", "col_offset", "end_lineno", "end_col_offset")


class _NameInfo(NamedTuple):
    """A node's own name, context, operand (the name called, caught or imported) and declared names.

    ``context`` is the usage of a name, the form of a call, or the statically known control-flow
    behavior of a statement.
    """

    own: str | None = None
    context: str | None = None
    operand: str | None = None
    declared: list[str] | None = None


_EMPTY_NAME_INFO = _NameInfo()
_NAME_EXTRACTORS = {
    **dict.fromkeys(_SCOPE_TYPES, lambda n: _NameInfo(n.name)),
    "Name": lambda n: _NameInfo(n.id, type(n.ctx).__name__),
    "Attribute": lambda n: _NameInfo(n.attr),
    "arg": lambda n: _NameInfo(n.arg),
    "alias": lambda n: _NameInfo(n.asname or n.name, operand=n.name),
    "ImportFrom": lambda n: _NameInfo(operand="." * n.level + (n.module or "")),
    "Call": lambda n: _NameInfo(
        None, _classify_call(n), getattr(n.func, "id", getattr(n.func, "attr", None))
    ),
    "keyword": lambda n: _NameInfo(operand=n.arg),
    "ExceptHandler": lambda n: _NameInfo(
        None, None, getattr(n.type, "id", None), n.name and [n.name]
    ),
    **dict.fromkeys(("Global", "Nonlocal"), lambda n: _NameInfo(declared=n.names)),
    **dict.fromkeys(
        ("MatchAs", "MatchStar"), lambda n: _NameInfo(declared=n.name and [n.name])
    ),
    "MatchMapping": lambda n: _NameInfo(declared=n.rest and [n.rest]),
    "NamedExpr": lambda n: _NameInfo(declared=[n.target.id]),
    "AnnAssign": lambda n: _NameInfo(context=None if n.value else "Bare"),
    **dict.fromkeys(
        ("If", "While"), lambda n: _NameInfo(context=_classify_condition(n.test))
    ),
    "match_case": lambda n: _NameInfo(
        context=None if n.guard else _classify_match_pattern(n.pattern)
    ),
    "With": lambda n: _NameInfo(
        context="Files" if all(map(_opens_file, n.items)) else None
    ),
}


def _classify_call(call: ast.Call) -> str | None:
    """Classify a call as ``self.f()``, ``super().f()`` or ``f()`` without unpacking, else None."""
    match call.func:
        case ast.Attribute(value=ast.Name(id="self")):
            return "OnSelf"
        case ast.Attribute(
            value=ast.Call(func=ast.Name(id="super"), args=[], keywords=[])
        ):
            return "OnSuper"
        case ast.Name() if all(keyword.arg for keyword in call.keywords):
            return None if ast.Starred in map(type, call.args) else "Plain"
    return None


def _opens_file(item: ast.withitem) -> bool:
    context_manager = item.context_expr
    return (
        isinstance(context_manager, ast.Call)
        and getattr(context_manager.func, "id", None) == "open"
    )


def _classify_condition(test: ast.expr) -> str | None:
    return (
        ("Always" if test.value else "Never")
        if isinstance(test, ast.Constant)
        else None
    )


def _classify_match_pattern(pattern: ast.pattern) -> str:
    while isinstance(pattern, ast.MatchAs | ast.MatchOr):
        pattern = (
            pattern.patterns[-1]
            if isinstance(pattern, ast.MatchOr)
            else pattern.pattern
        )
    return "Always" if pattern is None else "Unguarded"


def filter_python_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose normalized ``file_path`` ends in ``.py``."""
    return files.where(F.col("file_path").endswith(".py"))


def as_sources(
    files: DataFrame, event_time: Column | str | None = None, revision: Column | int = 0
) -> DataFrame:
    """Prepare files for parsing by adding their ID, content hash and size.

    ``event_time`` is the timestamp of the resulting events and defaults to now. ``revision``
    distinguishes and orders multiple versions of a file that are parsed together.
    """
    return files.withColumns(
        {
            "file_id": identity.file_id(),
            "revision": F.lit(revision).cast("bigint"),
            "file_hash": identity.content_hash(),
            "file_size_bytes": F.expr("bigint(coalesce(octet_length(content), 0))"),
            "event_time": F.lit(current_time() if event_time is None else event_time),
        }
    ).select(*SOURCE_COLUMNS, "content")


def flatten(
    sources: DataFrame,
    columns: Iterable[str] = GRAPH_COLUMNS,
    roots_only: bool = False,
    skeleton: bool = False,
    is_partitioned: bool = False,
) -> DataFrame:
    """Parse the output of ``as_sources`` into one row per AST node occurrence.

    Exactly one row per source has an ``outcome``: the root node or, if parsing fails, a row whose
    node columns are null. ``roots_only`` returns only those rows. ``skeleton`` returns those rows,
    the statements, and the nodes that can read or bind a variable. Failures are isolated per file.
    Spark cannot prune the output columns of a Python function, so request only the ``columns``
    you need.

    Parsing expands the data about 100x, so files are first repartitioned according to their total
    size, and rows are emitted in small batches regardless of file size. Set ``is_partitioned`` to
    skip the repartition if this is already done, as in the output of ``join_selected_files``.
    """
    required_columns = {*_IDENTITY_COLUMNS, *columns}
    passthrough_schema = StructType(
        [field for field in sources.schema if field.name in required_columns]
    )
    node_fields = {
        name: data_type
        for name, data_type in _OCCURRENCE_FIELDS.items()
        if name in required_columns
    }
    schema = StructType(
        passthrough_schema.fields
        + StructType.fromDDL(schemas.to_ddl(node_fields)).fields
    )
    arrow_schema = to_arrow_schema(schema)
    with_hashes = "subtree_hash" in node_fields

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with rare_garbage_collection():
            for batch in batches:
                for chunk in _parse_to_column_chunks(
                    batch["content"], roots_only, with_hashes, skeleton
                ):
                    source_batch = batch.select(passthrough_schema.names).take(
                        pa.array(chunk["source"])
                    )
                    node_arrays = [
                        pa.array(chunk[name], arrow_schema.field(name).type)
                        for name in node_fields
                    ]
                    yield pa.record_batch(
                        source_batch.columns + node_arrays, names=arrow_schema.names
                    )

    if is_partitioned:
        return sources.mapInArrow(parse_batches, schema)
    total_bytes = _COMPRESSION_RATIO * estimate_scan_bytes(sources, "content")
    total_bytes = (
        total_bytes or sources.agg(F.zeroifnull(F.sum("file_size_bytes"))).first()[0]
    )
    num_partitions = estimate_task_count(
        sources.sparkSession, total_bytes, SOURCE_BYTES_PER_TASK
    )
    return sources.repartition(num_partitions, *REVISION_KEY).mapInArrow(
        parse_batches, schema
    )


def filter_parsed_nodes(syntax: DataFrame) -> DataFrame:
    """Drop the rows that only report a parse failure."""
    return syntax.where("node_type IS NOT NULL")


def is_statement() -> Column:
    """Match statements, handlers and match cases, based on ``field_name`` and ``list_index``."""
    return F.col("field_name").isin(*BLOCK_FIELDS) & F.isnotnull("list_index")


@contextmanager
def rare_garbage_collection() -> Iterator[None]:
    """Temporarily raise the GC threshold, since ASTs have no reference cycles to collect."""
    original_thresholds = gc.get_threshold()
    gc.set_threshold(_GC_ALLOCATION_THRESHOLD)
    try:
        yield
    finally:
        gc.set_threshold(*original_thresholds)


def _parse_to_column_chunks(
    contents: pa.Array, roots_only: bool, with_hashes: bool, skeleton: bool
) -> Iterator[dict]:
    """Parse files into columnar chunks, where ``source`` is the index of each row's input file."""
    rows = (
        (index, *row)
        for index, content in enumerate(contents)
        for row in islice(
            _parse_file_rows(content.as_py(), with_hashes, skeleton),
            1 if roots_only else None,
        )
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield dict(zip(("source", *_OCCURRENCE_FIELDS), zip(*chunk), strict=True))


def _parse_file_rows(
    content: bytes | None, with_hashes: bool, skeleton: bool
) -> Iterator[tuple]:
    start_time = time.perf_counter()
    tree = None
    error_details = (None, None, None, None)
    try:
        if content is None:
            raise OSError("the file could not be read")
        text = content.decode()
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(text)
    except SyntaxError as error:
        error_details = ("SyntaxError", error.msg, error.lineno, error.offset)
    except Exception as error:
        error_details = (type(error).__name__, str(error) or repr(error), None, None)
    outcome = (round((time.perf_counter() - start_time) * 1000, 2), *error_details)

    if tree is None:
        return iter([(outcome, *_NULL_NODE_VALUES)])
    snippets = {
        lineno: line.strip()[:SNIPPET_LENGTH]
        for lineno, line in enumerate(text.splitlines(), 1)
    }
    return _flatten_tree(
        tree,
        snippets,
        _compute_subtree_hashes(tree) if with_hashes else {},
        outcome,
        skeleton,
    )


def _compute_subtree_hashes(tree: ast.Module) -> dict[ast.AST, bytes]:
    """Hash each node bottom-up from its type, its field values and its children's hashes."""
    hashes = {}

    def canonicalize(value: object) -> object:
        if isinstance(value, list):
            return [*map(canonicalize, value)]
        # Use hex because Python limits the length of int-to-decimal string conversions.
        return (hex(value),) if type(value) is int else hashes.get(value, value)

    for node in reversed(list(ast.walk(tree))):
        parts = [
            type(node).__name__,
            *(canonicalize(getattr(node, name)) for name in node._fields),
        ]
        hashes[node] = hashlib.blake2b(ascii(parts).encode(), digest_size=16).digest()
    return hashes


def _flatten_tree(
    tree: ast.Module,
    snippets: dict[int, str],
    hashes: dict[ast.AST, bytes],
    outcome: tuple,
    skeleton: bool,
) -> Iterator[tuple]:
    """Yield node rows using an explicit stack, since nesting can exceed Python's recursion limit.

    ``inherited`` holds the columns from ``parent_path`` to ``function_type``, and ``position``
    holds ``field_name``, ``list_index`` and ``previous_type``.
    """
    skipped_fields = _SCALAR_FIELDS.union(_TOKEN_FIELDS if skeleton else ())
    child_fields = {"Constant": []}
    stack = [
        (
            tree,
            "root",
            (None, None, None, 0, None, None, None, None),
            (None, None, None),
        )
    ]
    while stack:
        node, path, inherited, position = stack.pop()
        node_type = type(node).__name__
        name_info = (
            _NAME_EXTRACTORS[node_type](node)
            if node_type in _NAME_EXTRACTORS
            else _EMPTY_NAME_INFO
        )
        if node_type in _FUNCTION_TYPES:
            inherited = (*inherited[:-2], path, node_type)
        if not skeleton or node_type in _SKELETON_TYPES:
            location = (
                (*_get_span(node), snippets.get(node.lineno))
                if node._attributes
                else _NULL_LOCATION_VALUES
            )
            block_lengths = (
                _get_block_lengths(node) if node_type in _TYPES_WITH_BLOCKS else None
            )
            yield outcome, path, node_type, hashes.get(
                node
            ), block_lengths, *inherited, *position, *name_info, *location
            outcome = None
        if node_type not in child_fields:
            child_fields[node_type] = [
                field for field in node._fields if field not in skipped_fields
            ]
        if not (fields := child_fields[node_type]):
            continue

        _, _, _, depth, enclosures, scope_name, function_path, function_type = inherited
        if "body" in fields or "generators" in fields:
            enclosures = (
                f"{enclosures},{depth}:{node_type}" if depth else f"0:{node_type}"
            )
        scope_name = node.name if node_type in _SCOPE_TYPES else scope_name
        child_inherited = (
            path,
            node_type,
            name_info.context,
            depth + 1,
            enclosures,
            scope_name,
            function_path,
            function_type,
        )
        for field in fields:
            value = getattr(node, field)
            if isinstance(value, ast.AST):
                stack.append(
                    (value, f"{path}.{field}", child_inherited, (field, None, None))
                )
            elif isinstance(value, list):
                previous_type = None
                for index, item in enumerate(value):
                    if isinstance(item, ast.AST):
                        position = (field, index, previous_type)
                        stack.append(
                            (
                                item,
                                f"{path}.{field}[{index}]",
                                child_inherited,
                                position,
                            )
                        )
                        previous_type = type(item).__name__


def _get_block_lengths(node: ast.AST) -> list[int]:
    return [len(getattr(node, block, ())) for block in BLOCK_FIELDS]
