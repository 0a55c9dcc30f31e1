"""Small input tables for tests. All data, including the malformed text, is synthetic.

IDs, hashes and timestamps have low cardinality, so ties, duplicates and conflicts are common.
"""

import json
from copy import deepcopy
from datetime import UTC, datetime, timedelta
from random import Random

from codeweft import schemas
from codeweft.sources.tables import TABLE_SCHEMAS
from tests.models import terms
from tests.models.audits import PHASES
from tests.models.terms import EDGES, ERRORS, METADATA, NODES, sha256_hex
from tests.support import write_table

# One hour before daylight saving time starts in America/New_York.
START_TIME = datetime(2025, 3, 9, 6, tzinfo=UTC)
REPO_ID = "acme/app"

ALL_CONSTRUCTS_SOURCE = '''\
import os.path, json as js
from . import sibling as other
total = total + 1; größe = "é" + str(total)

@decorate(helper())
async def fetch(a, /, b=helper(), *rest, c, d=1, **more) -> int:
    """Fetch."""
    async for item in a:
        await item.helper()
    else:
        pass
    async with a as b: yield b
    def helper(): return {**more, 1: 2}

class Shape(Base, metaclass=Meta):
    def helper(self): return [n for n in range(3) if (seen := n)]
    area = lambda self: self.helper()[0]()

def helper():
    global total
    while total:
        total -= 1
        if total > 3: continue
        elif total: break
    else:
        del total
    try:
        Shape()
    except ValueError as error: raise
    except (OSError, KeyError): pass
    except os.error: pass
    except: pass
    else: return ﬁle
    finally: file = 1; print(file)
    try: pass
    except* TypeError: pass
    except* ValueError: pass
    match total:
        case [first, *others]: first; others
        case _: pass
print(f"{total!r:>{größe}}")
'''.encode()

SAMPLE_SOURCES = {
    "pkg/everything.py": ALL_CONSTRUCTS_SOURCE,
    "pkg/__init__.py": b"",
    "pkg/Copy.py": b"x = 1\nprint(x)\n",
    "pkg/copy.py": b"x = 1\nprint(x)\n",
    "_private/.hidden [1].py": b"a = 1\r\nb = a\rc = b\n",
    "maß.py": "\x0c\ns = '\u2028'\nt = s  # \u00a0\n".encode(),
    "mast.py": ("text = '" + "🙂" * 150 + "'\n").encode(),
    "Übung/表.PY": b"pass\n",
    "deep.py": b"x = " + b"+".join([b"y"] * 300) + b"\n",
    "busy.py": b"v = v\n" * 70,
    "broken.py": b"def broken(:\n",
    "indented.py": b"if x:\npass\n",
    "latin.py": b"# caf\xe9\n",
    "marked.py": b"\xef\xbb\xbfx = 1\n",
    "nul.py": b"x = 1\x00\n",
    "unreadable.py": None,
    "header.py": b"# AUTOMATICALLY gen\xfferated\n",
    "folded.py": "# thiſ ﬁle was generated by hand\n".encode(),
    "replaced.py": "# @gen\ufffderated\n".encode(),
    "late_header.py": b"#" * 4090 + b"@generated\n",
    **dict.fromkeys(
        (
            "contest.py",
            "build.py",
            "builder/latest.py",
            "Tests/unit.py",
            "teſts/unit.py",
            "a/smoke_test/b.py",
            "test_x/c.txt",
            "setup.py",
            "api_pb2.py",
            "x_TESTS.py",
            ".py",
            "..py",
            "a..py",
            "notes.txt",
        ),
        b"value = 1\n",
    ),
}
IMPORT_SOURCES = {
    "top.py": "import a.b as c, top, A, lib, ﬁx\nfrom . import a\nfrom .. import top\nimport pkg",
    "fix.py": "(",
    "a.py": "from a import b, missing\nfrom a.b import *",
    "a/__init__.py": "from .b import name\nfrom ..top import *\nfrom .gone import x",
    "a/b.py": "def f():\n    from . import *\n    from .. import nothing\n    from ... import a",
    "src/lib.py": "from .a import missing",
    "src/a/missing.py": "import lib",
    "base.py": "class Base:\n    def run(self): self.step()",
    "child.py": "import base\nclass Child(base.Base):\n    def run(self): super().run()",
}


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def repo_files():
    other_repo_files = [
        ("acme/small", "main.py", b"main()\n"),
        ("acme/docs", "README.md", b"hello"),
    ]
    other_repo_files += [
        ("acme/layers", path, text.encode()) for path, text in IMPORT_SOURCES.items()
    ]
    return [
        (REPO_ID, path, content) for path, content in SAMPLE_SOURCES.items()
    ] + other_repo_files


def file_edits():
    changes = [
        ("pkg/copy.py", 10, b"x = 2\ny = x\nprint(y)\n"),
        (".\\pkg\\copy.py", 10, b"x = 3\n"),
        ("pkg//copy.py", 5, b"late = 1\n"),
        ("a/../pkg/Copy.py", 70, b"def broken(:\n"),
        ("contest.py", 1, b"# note\nvalue = 1\n"),
        ("contest.py", 2, b"value = 1\n"),
        ("build.py", 3, None),
        ("broken.py", 4, b"def fixed(): pass\n"),
        ("new.py", 5, b"a = 1\n"),
        ("new.py", 5, b"b = f(a)\n"),
        ("./new.py", 5, b"a = 1\n"),
        ("never.py", 6, b"("),
        ("setup.py", 7, b"setup()\n"),
        ("Übung/表.PY", 8, b"pass; pass\n"),
        ("notes.txt", 9, b"changed"),
        ("/../abs/./x.txt", 9, b""),
    ]
    edits = [
        (10 + i, REPO_ID, path, at(minute), content)
        for i, (path, minute, content) in enumerate(changes)
    ]
    return edits + edits[:2]


def publish_requests():
    requests = [
        (REPO_ID, None),
        ("acme/small", []),
        ("acme/docs", []),
        (REPO_ID, ["setup.py", "./setup.py", "unreadable.py", "pkg\\copy.py", "..py"]),
        (
            REPO_ID,
            [
                "pkg/copy.py",
                None,
                "",
                " ",
                ".py",
                "/abs.py",
                "a/../../up.py",
                "PKG/copy.py",
            ],
        ),
        ("nobody/home", ["main.py"]),
        ("nobody/home", None),
    ]
    return [
        (request_id, repo, paths, START_TIME)
        for request_id, (repo, paths) in enumerate(requests)
    ]


def node_id(index):
    return f"node_{sha256_hex(str(index))}"


def event_time(minute):
    return at(minute).strftime("%Y-%m-%dT%H:%M:%SZ")


def make_event(topic, path="a.py", content="one", minute=0, repo=REPO_ID, **overrides):
    """Build a valid event for a file revision, with ``file_hash`` derived from ``content``."""
    span = dict.fromkeys(schemas.SPAN_FIELDS, 1)
    payloads = {
        NODES: {
            "node_id": node_id(0),
            "label": "Name",
            "properties": {
                "type": "Name",
                **span,
                "name": "é",
                "code_snippet": "é/",
                "scope": None,
            },
        },
        EDGES: {
            "edge_id": f"edge_{sha256_hex('0')}",
            "type": "CFG_NEXT",
            "source_id": node_id(0),
            "target_id": node_id(1),
            "properties": {"sequence": 0},
        },
        METADATA: {
            "file_size_bytes": 10,
            "total_nodes": 2,
            "total_edges": {"ast": 1, "cfg": 1, "dfg": 0, "call": 0},
            "parser_version": "ast-stdlib-3.x",
            "parse_duration_ms": 1.5,
        },
        ERRORS: {
            "error_type": "SyntaxError",
            "error_message": "",
            "line_number": 1,
            "col_offset": None,
        },
    }
    envelope = {
        "schema_version": "1.0",
        "event_time": event_time(minute),
        "topic": topic,
        "repo_id": repo,
        "file_id": terms.file_id(repo, path),
        "file_path": path,
        "file_hash": sha256_hex(content),
        "parse_status": "error" if topic == ERRORS else "success",
    }
    return envelope | payloads[topic] | overrides


def records(events, first_offset=0):
    """Convert events to topic log records with consecutive offsets, preserving their order."""
    return [
        (
            e["topic"],
            0,
            offset,
            at(offset),
            e.get("node_id") or e.get("edge_id") or e["file_id"],
            json.dumps(e),
        )
        for offset, e in enumerate(events, first_offset)
    ]


EDGE_CASE_VALUES = (
    None,
    "",
    "7",
    7,
    -1,
    2.5,
    True,
    2**40,
    [],
    ["a", 1],
    [["a"]],
    {"k": 1},
    "x" * 121,
)
EDGE_CASE_TIMESTAMPS = (
    "2025-03-09T08:03:00+02:00",
    "2025-03-09T06:02:00.5Z",
    "2025-02-30T00:00:00Z",
    "2025-03-09",
    "2025-03-09T06:02:00",
    "2025-03-09T06:02:00.1234567Z",
    "2025-03-09T06:02:00Z\n",
    "2025-03-09T23:30:00-01:00",
)


def _corrupt_json_object(rng, value, get_replacements):
    """Drop, add or replace one random, possibly nested, field of a JSON object in place."""
    name = rng.choice([*value, "extra"])
    nested = value.get(name)
    nested = nested[0] if isinstance(nested, list) and nested else nested
    if isinstance(nested, dict) and rng.random() < 0.85:
        _corrupt_json_object(rng, nested, get_replacements)
    elif name in value and rng.random() < 0.25:
        del value[name]
    else:
        value[name] = deepcopy(rng.choice(get_replacements(name, value.get(name))))


def _random_revision(rng, minute):
    repo, path = rng.choice(
        [(REPO_ID, "a.py")] * 4
        + [(REPO_ID, "b.py"), (REPO_ID, "c.py"), ("acme/lib", "a.py")]
    )
    return {"repo": repo, "path": path, "content": rng.choice("xyz"), "minute": minute}


def topic_log(rng, num_records=900):
    log = []
    for offset in range(num_records):
        topic = rng.choice([NODES] * 3 + [EDGES] * 4 + [METADATA, METADATA, ERRORS])
        revision = _random_revision(rng, offset // 60 + rng.randrange(-2, 3))
        if rng.random() < 0.4:
            revision["path"] = f"quiet_{rng.randrange(40)}.py"
        event = make_event(topic, **revision)
        if topic == NODES:
            event["node_id"] = node_id(rng.randrange(12))
        if topic == EDGES:
            event["edge_id"] = f"edge_{sha256_hex(str(rng.randrange(30)))}"
            event["source_id"], event["target_id"] = (
                node_id(rng.randrange(15)) for _ in "ab"
            )
            if rng.random() < 0.2:
                name = rng.choice(["len", "print"])
                event["target_id"] = rng.choice(
                    [f"external::{name}", event["target_id"]]
                )
                event["properties"] = {"callee_name": name, "is_external": True}
        if topic == METADATA and rng.random() < 0.25:
            event["parse_status"] = "error"
        key = event.get("node_id") or event.get("edge_id") or event["file_id"]
        if rng.random() < 0.35:
            _corrupt_json_object(
                rng,
                event,
                lambda name, _: (
                    EDGE_CASE_TIMESTAMPS if name == "event_time" else EDGE_CASE_VALUES
                ),
            )
        json_options = rng.choice([{"separators": (",", ":")}, {"indent": 1}])
        text = json.dumps(event, **json_options, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.06:
            malformed_values = (
                text[:-5],
                f"{text} x",
                text * 2,
                f"{text},{text}",
                f"[{text}]",
                f'{text}],"x":[1',
                f'{text}],"closed":true}} junk',
                text.replace('"', "'"),
            )
            text = rng.choice(
                [None, "", "17", "null", '{"a":NaN}', "{}", *malformed_values]
            )
        key = rng.choice([key] * 20 + [None, "", "stray"])
        log.append(
            (topic, rng.randrange(3), offset * 40_000, at(offset // 4 * 240), key, text)
        )
    return log + [
        (name, 0, 1, START_TIME, None, "probe")
        for name in ("cpg.neo4j.dlq", "elsewhere")
    ]


def _drop_random_fields(rng, rows, *required):
    return [
        {k: v for k, v in row.items() if k in required or rng.random() > 0.04}
        for row in rows
    ]


def generate_store_tables(rng, size=70):
    def make_stored_event(topic):
        return make_event(topic, **_random_revision(rng, rng.randrange(-3, 1)))

    node_types = ["FunctionDef"] * 4 + [
        "AsyncFunctionDef",
        "Name",
        "Name",
        "Module",
        "If",
    ]
    nodes = [
        make_stored_event(NODES)
        | {
            "node_id": node_id(i),
            "is_placeholder": rng.random() < 0.1,
            "node_type": rng.choice(node_types),
            "node_name": f"f{rng.randrange(25)}",
            "line_number": rng.randrange(1, 12),
            "end_lineno": rng.randrange(6, 15),
            "code_snippet": f"line {i}",
        }
        for i in range(3, size)
    ]
    nodes += [
        {"node_id": f"external::{name}", "is_external": True}
        for name in ("f0", "len", "unused")
    ]
    edges = []
    for i in range(size * 4):
        edge_type = rng.choice(
            [*schemas.EDGE_TYPES, "AST_CHILD", "CALL", "CALL", "CALL_EXTERNAL", "odd"]
        )
        name, edge = f"f{rng.randrange(25)}", make_stored_event(EDGES)
        target_id = (
            f"external::{name}"
            if edge_type == "CALL_EXTERNAL"
            else node_id(rng.randrange(size))
        )
        endpoints = node_id(rng.randrange(size)), target_id
        call_site_id = node_id(i) if "CALL" in edge_type else ""
        canonical_id = terms.edge_id(
            edge["repo_id"],
            edge["file_id"],
            edge["file_path"],
            edge_type,
            *endpoints,
            call_site_id,
        )
        edge |= dict(
            zip(("source_id", "target_id"), endpoints),
            edge_type=edge_type,
            callee_name=name,
        )
        edge |= {
            "child_type": rng.choice(["Store", "Load"]),
            "call_site_id": node_id(i),
        }
        edges.append(
            edge | {"edge_id": f"edge_{sha256_hex(str(i))}" if i < 15 else canonical_id}
        )
    cycle_ids = [
        node["node_id"] for node in nodes if node.get("node_type") == "FunctionDef"
    ][-4:]
    for endpoints in [
        *zip(cycle_ids, cycle_ids[1:3] + cycle_ids[:1]),
        (cycle_ids[3], cycle_ids[3]),
    ]:
        call = {"edge_id": f"edge_{sha256_hex(str(endpoints))}", "edge_type": "CALL"}
        edges.append(
            make_stored_event(EDGES)
            | call
            | dict(zip(("source_id", "target_id"), endpoints))
        )
    edges = list({edge["edge_id"]: edge for edge in edges}.values())

    documents = list(
        {
            d["file_id"]: d for d in (make_stored_event(METADATA) for _ in range(12))
        }.values()
    )
    documents += [
        make_event(METADATA, path=f"quiet_{n}.py", content="x", minute=5)
        for n in range(20)
    ]
    files = [
        d | {f"total_{k}_edges": v for k, v in d["total_edges"].items()}
        for d in documents
    ]
    documents = [
        document | {"document_id": document["file_id"]} for document in documents[1:]
    ]
    documents.append(
        documents[0] | {"document_id": "foreign", "file_path": 'é/"\\u001F\x1f\\\x0b\n'}
    )
    tables = {
        "graph_nodes": _drop_random_fields(rng, nodes, "node_id"),
        "graph_edges": _drop_random_fields(
            rng, edges, "edge_id", "source_id", "target_id"
        ),
        "graph_files": _drop_random_fields(rng, files, "file_id"),
    }
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    return with_duplicates | {
        "metadata_docs": _drop_random_fields(rng, documents, "document_id")
    }


def checkpoint_files():
    def make_offset_log(offsets):
        return f'v1\n{{"batchWatermarkMs":0}}\n{offsets}'

    offsets_json = json.dumps(
        {METADATA: {0: 0, 1: 18_000_000, 2: 10**11, 7: 3}, NODES: {0: 2**16}}
    )
    checkpoints = {
        "healthy": {
            "offsets/9": make_offset_log("{}"),
            "commits/9": "v1",
            "offsets/10": make_offset_log(offsets_json),
            "commits/10": "",
        },
        "twin": {
            "offsets/1": make_offset_log(offsets_json).replace("\n", "\r\n")
            + "\r\n \r\n",
            "commits/1": None,
        },
        "pending": {
            "offsets/0": make_offset_log('{"logOffset":3}'),
            "commits/0": "v1",
            "offsets/1": None,
            "offsets/2": "",
        },
        "mixed": {
            "offsets/0": make_offset_log(
                '{"t":{"0":"5","1":2.5,"2":true,"x":4,"3":-1},"9":[1,[2]]}'
            ),
            "commits/0": "",
        },
        "missing": {"commits/4": "v1", "offsets/3": make_offset_log("{}")},
        "cut": {
            "offsets/0": make_offset_log('{"cpg.metadata":{"0":4'),
            "commits/0": "v1",
        },
        "trailing": {"offsets/0": "v1\n{} x\n{}", "commits/0": "v1"},
        "unreadable": {"offsets/0": None, "commits/0": "v1"},
        "bare": {"offsets/0": "v1\n", "commits/0": "v1"},
        "strays": {
            "metadata": "{}",
            "offsets/.0.crc": "x",
            "offsets/1.tmp": "",
            "sources/0/0": "v1",
        },
    }
    return [
        (name, path, text, START_TIME)
        for name, files in checkpoints.items()
        for path, text in files.items()
    ]


def audit_targets():
    selectors = [
        *(
            (path, repo, None)
            for path in ("a.py", "b.py", "quiet_1.py", "gone.py")
            for repo in (None, REPO_ID)
        ),
        *(
            ("other.py", None, terms.file_id(REPO_ID, path))
            for path in ("a.py", "c.py", "gone.py")
        ),
        ("a.py", None, "foreign"),
    ]
    checkpoints = ["healthy", "pending", "missing", "nowhere", "strays"]
    return [
        (i, *selector, checkpoints[i % 5]) for i, selector in enumerate(selectors * 2)
    ]


def make_snapshot(phase):
    """Build the snapshot expected after ``phase`` in a successful replay run."""
    step = min(PHASES.index(phase), 3)
    size = 2 if step < 2 else 3
    edge_counts = {"ast": size - 1, "cfg": 1, "dfg": 0, "call": 0}
    document = make_event(
        METADATA,
        content=str(size),
        minute=step,
        total_nodes=size,
        total_edges=edge_counts,
    )
    graph = {
        "file_id": document["file_id"],
        "source_file_count": 1,
        "source_file": document
        | {
            f"total_{edge_type}_edges": count
            for edge_type, count in edge_counts.items()
        },
        "edge_types": {"AST_CHILD": size - 1, "CFG_NEXT": 1},
    }
    for kind in ("node", "edge"):
        graph |= {
            f"{kind}s": size,
            f"distinct_{kind}_ids": size,
            f"duplicate_{kind}_ids": 0,
        }
        graph[f"{kind}_file_hashes"] = [document["file_hash"]]
    return {
        "schema_version": "2.0",
        "captured_at": event_time(PHASES.index(phase)),
        "target": {
            name: document[name] for name in ("repo_id", "file_id", "file_path")
        },
        "graph": graph,
        "docs": {
            "document_count": 1,
            "documents": [deepcopy(document) | {"_id": document["file_id"]}],
            "duplicate_file_ids": 0,
            "collection_document_count": 5,
            "collection_fingerprint": sha256_hex(str(step)),
        },
        "checkpoint": {
            "exists": True,
            "latest_committed_batch": step,
            "committed_offsets": {METADATA: {"0": 10, "1": step}},
            "committed_offset_total": 10 + step,
            "pending_offset_batches": [],
            "errors": [],
        },
    }


def _replacement_values(_, value):
    if isinstance(value, list):
        return None, [], value * 2 or [4]
    return {bool: (None, False), int: (None, 0, 1, 9), dict: (None, {})}.get(
        type(value), (None, "", "other")
    )


def replay_snapshots(rng, num_runs=250):
    rows = []
    for run_id in range(num_runs):
        for phase in [*PHASES, "warm_up"]:
            snapshot = make_snapshot(phase if phase in PHASES else "baseline")
            if run_id and rng.random() < {"modified_replay": 0.4, "warm_up": 0.9}.get(
                phase, 0.01
            ):
                continue
            if run_id and rng.random() < 0.5:
                _corrupt_json_object(rng, snapshot, _replacement_values)
            text = json.dumps(snapshot, sort_keys=rng.random() < 0.5)
            if run_id and rng.random() < 0.02:
                text = rng.choice([None, text[:-1], f"[{text}]", f'{text}],"x":[1'])
            rows.append((run_id, phase, text))
    return rows


def write_sample_tables(output_dir, seed=1):
    """Write all eleven sample tables to ``output_dir`` as Parquet and return the directory."""
    rng = Random(seed)
    tables = generate_store_tables(rng) | {
        "repo_files": repo_files(),
        "file_edits": file_edits(),
        "publish_requests": publish_requests(),
        "topic_log": topic_log(rng),
        "audit_targets": audit_targets(),
        "checkpoint_files": checkpoint_files(),
        "replay_snapshots": replay_snapshots(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return output_dir
