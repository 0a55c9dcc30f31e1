"""Deterministic ids.

An id depends on an element's location, never on the file's content or when it was parsed.
Republishing a file therefore produces the same ids, which lets every sink upsert.

Each function reads the file's ``repo_id``, ``file_id`` and ``file_path`` columns by name.
The path must be normalized. Any null input gives a null id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTERNAL_PREFIX = "external::"
_SEPARATOR = "\x1f"
_FILE_ID_PARTS = {"repo": "repo_id", "file": "file_id", "path": "file_path"}


def _hash_id(prefix: str, **parts: str) -> Column:
    """Build a prefixed SHA-256 id from labelled SQL expressions."""
    concat_args = f", '{_SEPARATOR}', ".join(
        f"'{label}=', {value}" for label, value in parts.items()
    )
    return F.expr(f"concat('{prefix}', sha2(concat({concat_args}), 256))")


def content_hash(content: str = "content") -> Column:
    """Hash a file's bytes. Unreadable (null) content gives an empty string."""
    return F.coalesce(F.sha2(content, 256), F.lit(""))


def file_id() -> Column:
    """Build a file id from its repository and path."""
    return _hash_id("file_", repo="repo_id", path="file_path")


def node_id(structural_path: str, node_type: str) -> Column:
    """Build a node id from its position in the file's AST and its type."""
    return _hash_id("node_", **_FILE_ID_PARTS, ast_path=structural_path, type=node_type)


def edge_id(
    edge_type: str = "edge_type",
    source: str = "source_id",
    target: str = "target_id",
    call_site: str = "call_site_id",
) -> Column:
    """Build an edge id from its type and endpoints.

    Call edges also include the call site, so two calls to the same function get distinct ids.
    """
    occurrence = f"IF({edge_type} IN ('CALL', 'CALL_EXTERNAL'), {call_site}, '')"
    parts = {
        "type": edge_type,
        "source": source,
        "target": target,
        "occurrence": occurrence,
    }
    return _hash_id("edge_", **_FILE_ID_PARTS, **parts)


def external_id(name: str) -> Column:
    """Build the id of a symbol that no indexed file defines. It is shared across repositories."""
    return F.concat(F.lit(EXTERNAL_PREFIX), name)


def pack_id(column: str) -> Column:
    """Encode any id as binary for a shuffle. Ids ending in a hash shrink by about half."""
    return F.expr(rf"""IF(right({column}, 64) RLIKE r'\A[0-9a-f]{{64}}\z',
            concat(X'01', unhex(right({column}, 64)), binary(left({column}, length({column}) - 64))),
            concat(X'00', binary({column})))""")


def unpack_id(column: str) -> Column:
    """Decode an id encoded by ``pack_id``."""
    return F.expr(f"""IF(substr({column}, 1, 1) = X'01',
            concat(string(substr({column}, 34)), lower(hex(substr({column}, 2, 32)))),
            string(substr({column}, 2)))""")
