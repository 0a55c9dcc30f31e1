"""Build each repository's class hierarchy, compute its MROs and resolve method calls.

Only module-level classes and imports are considered. A base that does not resolve to such a class,
such as one from a third-party package, is dropped.
"""

from collections import Counter, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions import identity
from codeweft.functions.graph import is_function
from codeweft.operators import imports
from codeweft.operators.joins import skewed_join, union_all
from codeweft.operators.parts import evaluate_upwards
from codeweft.operators.syntax import as_sources, flatten
from codeweft.storage.scratch import materialize

NAMES_PER_PARTITION = 100_000

_SYNTAX_COLUMNS = (
    *imports.SYNTAX_COLUMNS,
    "parent_type",
    "depth",
    "enclosures",
    "function_path",
    "list_index",
    "node_name",
    "name_context",
)
_STATEMENT_PATH_PATTERN = r"^root\.body\[(\d+)\]"
_BASE_PATH_PATTERN = rf"{_STATEMENT_PATH_PATTERN}\.bases\[(\d+)\](?:\.value)*+$"
_IS_METHOD_CALL = rf"""name_context IN ('OnSelf', 'OnSuper')
    AND enclosures LIKE '0:Module,1:ClassDef,%' AND regexp_count(function_path, r'\.') = 2"""


def _statement_index() -> Column:
    return F.regexp_extract("structural_path", _STATEMENT_PATH_PATTERN, 1).try_cast(
        "int"
    )


def _class_id() -> Column:
    """Return the ID of the module-level class that encloses a node."""
    path = "substring_index(structural_path, '.', 2)"
    return identity.node_id(path, "'ClassDef'").alias("class_id")


class ClassHierarchy:
    """Classes in a set of Python files, each with its method resolution order in ``ancestors``."""

    def __init__(
        self, files: DataFrame, names_per_partition: int = NAMES_PER_PARTITION
    ):
        is_binding = """node_type IN ('ClassDef', 'ImportFrom') AND depth = 1
                        OR node_type = 'alias' AND depth = 2"""
        role = (
            F.when(F.expr(is_binding), "binding")
            .when(F.col("structural_path").rlike(_BASE_PATH_PATTERN), "base")
            .when(
                is_function() & F.expr("depth = 2 AND parent_type = 'ClassDef'"),
                "method",
            )
            .when(F.expr(_IS_METHOD_CALL), "call")
        )
        syntax = flatten(as_sources(files), _SYNTAX_COLUMNS).withColumn("role", role)
        self._syntax = materialize(syntax.where("role IS NOT NULL"))

        bindings = materialize(
            _extract_bindings(self._syntax.where("role = 'binding'"), files)
        )
        exports = bindings.groupBy(
            F.col("file_id").alias("target_file_id"), "name"
        ).agg(F.max_by("node_id", "place").alias("export"))
        exports = exports.withColumnRenamed("name", "member_name")
        resolved_bindings = evaluate_upwards(
            _build_binding_dependencies(bindings, exports),
            _resolve_binding,
            names_per_partition,
        )
        bases = _resolve_base_names(
            self._syntax.where("role = 'base'"), bindings, exports
        )
        parents = (
            skewed_join(bases, resolved_bindings, ["key"])
            .groupBy("class_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(base_no, value[0] AS id))).id AS needs"
                )
            )
        )
        classes = bindings.where("is_class").selectExpr(
            "repo_id", "file_id", "node_id AS class_id"
        )
        dependencies = classes.join(parents, "class_id", "left").selectExpr(
            "repo_id", "file_id", "class_id AS key", "coalesce(needs, array()) AS needs"
        )
        mros = evaluate_upwards(dependencies, linearise, names_per_partition).where(
            "size(value) > 0"
        )
        self.classes = classes.join(
            mros.toDF("class_id", "ancestors"), "class_id", "left"
        )

    def method_calls(self) -> DataFrame:
        """Resolve each ``self.NAME()`` and ``super().NAME()`` call in a method to a ``target_id``.

        The target is the last definition of that method in the first MRO class that defines it.
        ``status`` is ``resolved``, ``unresolved``, or ``bad_hierarchy`` if Python would reject the
        class because of cyclic inheritance, a duplicate base or an inconsistent MRO.
        """
        calls = self._syntax.where("role = 'call'").select(
            identity.node_id("structural_path", "node_type").alias("call_site_id"),
            "file_id",
            _class_id(),
            F.col("operand_name").alias("method_name"),
            F.expr("int(name_context = 'OnSuper') AS skipped"),
        )
        methods = (
            self._syntax.where("role = 'method'")
            .groupBy(_class_id(), "node_name")
            .agg(
                F.max_by(identity.node_id("structural_path", "node_type"), "list_index")
            )
            .toDF("ancestor", "method_name", "method_id")
        )
        lookup_keys = ["class_id", "method_name", "skipped"]
        candidates = (
            calls.select(*lookup_keys)
            .distinct()
            .join(self.classes, "class_id")
            .select(*lookup_keys, F.posexplode("ancestors").alias("rank", "ancestor"))
        )
        first_match = "min_by(method_id, rank) FILTER (WHERE method_id IS NOT NULL AND rank >= skipped)"
        resolutions = (
            skewed_join(candidates, methods, ["ancestor", "method_name"], "left")
            .groupBy(*lookup_keys)
            .agg(F.expr(f"{first_match} AS target_id"))
            .withColumn(
                "status", F.expr("IF(target_id IS NULL, 'unresolved', 'resolved')")
            )
        )
        return (
            calls.join(resolutions, lookup_keys, "left")
            .fillna("bad_hierarchy", ["status"])
            .select(*calls.drop("skipped").columns, "target_id", "status")
        )


def _extract_bindings(syntax: DataFrame, files: DataFrame) -> DataFrame:
    """Extract the ``name`` bound by each class and import, with its position in ``place``.

    ``import a.b`` binds ``a``, but the module is referenced as ``a.b``, stored in ``spelling``.
    """
    annotated = syntax.withColumns(
        {
            "node_id": identity.node_id("structural_path", "node_type"),
            "name": F.substring_index("node_name", ".", 1),
            "spelling": F.col("node_name"),
            "place": F.struct(_statement_index().alias("statement_no"), "list_index"),
            "is_class": F.col("node_type") == "ClassDef",
        }
    )
    binding_columns = [
        "repo_id",
        "file_id",
        "node_id",
        "name",
        "spelling",
        "place",
        "is_class",
    ]
    imported_names = imports.extract_imported_names(annotated).where("name != '*'")
    import_refs = imported_names.select(
        *binding_columns, "file_path", "module_name", "member_name"
    )
    classes = annotated.where("is_class").select(*binding_columns)
    return union_all([classes, imports.resolve_import_targets(import_refs, files)])


def _build_binding_dependencies(bindings: DataFrame, exports: DataFrame) -> DataFrame:
    """Make each from-import depend on the binding it imports. Classes have no dependencies."""
    joined = skewed_join(bindings, exports, ["target_file_id", "member_name"], "left")
    return joined.where("is_class OR export IS NOT NULL").selectExpr(
        "repo_id", "file_id", "node_id AS key", "array_compact(array(export)) AS needs"
    )


def _resolve_binding(binding: str, taken_over: list[list[str]]) -> list[str]:
    return taken_over[0] if taken_over else [binding]


def _resolve_base_names(
    syntax: DataFrame, bindings: DataFrame, exports: DataFrame
) -> DataFrame:
    """Resolve each base class reference, ``N`` or ``M.N``, to the ``key`` of its binding."""
    base_no = (
        F.regexp_extract("structural_path", _BASE_PATH_PATTERN, 2)
        .cast("int")
        .alias("base_no")
    )
    name_parts = "sort_array(collect_list(struct(depth, node_name)), false).node_name"
    bases = (
        syntax.groupBy(
            "file_id", _class_id(), _statement_index().alias("statement_no"), base_no
        )
        .agg(
            F.expr(f"array_compact({name_parts}) AS parts"),
            F.expr(
                "every(node_type IN ('Name', 'Attribute', 'Subscript')) AS is_named"
            ),
        )
        .where("is_named")
        .selectExpr(
            "*",
            "get(parts, 0) AS name",
            "nullif(array_join(slice(parts, 1, size(parts) - 1), '.'), '') AS module",
        )
    )
    binding_struct = "struct(node_id, names_module, target_file_id)"
    latest_bindings = (
        bases.join(bindings, ["file_id", "name"])
        .where(
            "place.statement_no < statement_no AND (module IS NULL OR module = spelling)"
        )
        .groupBy(
            "class_id",
            "base_no",
            "module",
            F.element_at("parts", -1).alias("member_name"),
        )
        .agg(F.expr(f"max_by({binding_struct}, place) AS meant"))
        .select("*", "meant.*")
    )
    return skewed_join(
        latest_bindings, exports, ["target_file_id", "member_name"], "left"
    ).selectExpr(
        "class_id",
        "base_no",
        "IF(module IS NULL, node_id, IF(names_module, export, NULL)) AS key",
    )


def linearise(own: str, of_bases: list[list[str]]) -> list[str]:
    """Merge base MROs by C3 linearisation (Barrett et al., 1996); return ``[]`` if impossible."""
    if not all(of_bases):
        return []
    sequences = [*of_bases, [mro[0] for mro in of_bases]]
    tail_counts = Counter(name for sequence in sequences for name in sequence[1:])
    merged, queues = [own], list(map(deque, sequences))
    while queues := [queue for queue in queues if queue]:
        if (
            head := next(
                (queue[0] for queue in queues if not tail_counts[queue[0]]), None
            )
        ) is None:
            return []
        merged.append(head)
        for queue in queues:
            if queue[0] == head:
                queue.popleft()
                if queue:
                    tail_counts[queue[0]] -= 1
    return merged
