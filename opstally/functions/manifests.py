"""Extract the repository, tag and suite type from a YAML manifest as strings.

Documents of any depth are composed into a node tree but never constructed into Python objects, so
YAML tags cannot execute code, aliases are never expanded, and ``1.10`` is not coerced to ``1.1``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from opstally.functions.basics import ColumnOrName
from opstally.runtime import register_pickle_by_value

try:
    import yaml
except ImportError:
    yaml = None

register_pickle_by_value(__name__)

# Key path of each field in a manifest.
FIELD_PATHS = {
    "repository": ("metadata", "repository"),
    "tag": ("metadata", "tag"),
    "suite_type": ("v1", "action", "test_suite", "suite_type"),
}

_NULL = "tag:yaml.org,2002:null"
_MERGE = "tag:yaml.org,2002:merge"

# Plain scalars that resolve to a non-string tag.
_IMPLICIT_TAGS = {
    "<<": _MERGE,
    **dict.fromkeys(["", "~", "null", "Null", "NULL"], _NULL),
}


def extract_manifest_fields(content: ColumnOrName) -> Column:
    """Return a struct of the manifest fields, a ``misshapen`` flag and any parse ``error``.

    A field is null if it is missing, YAML null or not a scalar. ``misshapen`` is true if the
    document is empty or an intermediate node on a field's path is not a mapping.
    """
    if yaml is None:
        raise ImportError("Reading manifests needs PyYAML")
    fields_ddl = "".join(f"{name} string, " for name in FIELD_PATHS)
    return arrow_udf(
        _parse_manifest_batch, f"{fields_ddl}misshapen boolean, error string"
    )(content)


def _parse_manifest_batch(contents: pa.Array) -> pa.Array:
    fields = dict.fromkeys(FIELD_PATHS, pa.string())
    result_type = pa.struct({**fields, "misshapen": pa.bool_(), "error": pa.string()})
    return pa.array(map(read_manifest, contents.to_pylist()), result_type)


def read_manifest(content: bytes) -> dict:
    """Parse a manifest's fields. Invalid input returns an ``error`` entry instead of raising."""
    try:
        root = _compose_node_tree(content.decode("utf-8-sig"))
        resolved = {
            name: _resolve_path(root, path) for name, path in FIELD_PATHS.items()
        }
    except UnicodeDecodeError:
        return {"error": "The content is not UTF-8"}
    except yaml.YAMLError as error:
        return {"error": f"Invalid YAML: {' '.join(str(error).split())}"}
    fields = {name: value for name, (value, _) in resolved.items()}
    return {
        **fields,
        "misshapen": any(is_malformed for _, is_malformed in resolved.values()),
    }


def _compose_node_tree(text: str) -> yaml.Node | None:
    """Build the node tree from parser events. PyYAML's recursive composer can overflow the stack."""
    documents, anchors = [], {}
    stack = [documents]
    flow_depth = 0
    num_closing_brackets = text.count("]") + text.count("}")
    for event in yaml.parse(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
        if isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise yaml.YAMLError(f"found undefined alias {event.anchor}")
            stack[-1].append(anchors[event.anchor])
        elif isinstance(event, yaml.NodeEvent):
            node = _create_node(event)
            if event.anchor and anchors.setdefault(event.anchor, node) is not node:
                raise yaml.YAMLError(f"found duplicate anchor {event.anchor}")
            stack[-1].append(node)
            if isinstance(node, yaml.CollectionNode):
                stack.append(node.value)
                flow_depth += bool(event.flow_style)
            # The parser slows down with depth, so fail fast if the brackets cannot be balanced.
            # One bracket closes at most two levels, as in ``[a: b]``.
            if flow_depth > 2 * num_closing_brackets:
                raise yaml.YAMLError("a bracket is never closed")
        elif isinstance(event, yaml.CollectionEndEvent):
            stack.pop()
            flow_depth -= bool(flow_depth)
    if len(documents) > 1:
        raise yaml.YAMLError("expected a single document")
    return next(iter(documents), None)


def _create_node(event: yaml.NodeEvent) -> yaml.Node:
    """Create a node for an event. Mappings store a flat list of alternating keys and values."""
    if isinstance(event, yaml.ScalarEvent):
        is_plain, _ = event.implicit
        tag = _IMPLICIT_TAGS.get(event.value) if is_plain else event.tag
        return yaml.ScalarNode(tag, event.value)
    node_cls = (
        yaml.MappingNode
        if isinstance(event, yaml.MappingStartEvent)
        else yaml.SequenceNode
    )
    return node_cls(event.tag, [])


def _resolve_path(
    node: yaml.Node | None, path: tuple[str, ...]
) -> tuple[str | None, bool]:
    """Return the scalar at ``path``, and whether traversal stopped at a non-mapping node."""
    for key in path:
        if not isinstance(node, yaml.MappingNode):
            return None, True
        node = _get_mapping_value(node, key)
        if node is None:
            return None, False
    is_string = isinstance(node, yaml.ScalarNode) and node.tag != _NULL
    return (node.value if is_string else None), False


def _get_mapping_value(mapping: yaml.Node, key: str) -> yaml.Node | None:
    """Return the last explicit value for ``key``, or else the first inherited via a merge key."""
    stack, visited = [mapping], set()
    while stack:
        if not isinstance(mapping := stack.pop(), yaml.MappingNode):
            raise yaml.YAMLError("a merge key needs mappings")
        if mapping in visited:
            continue
        visited.add(mapping)
        merge_sources = []
        for key_node, value in zip(mapping.value[-2::-2], mapping.value[::-2]):
            if key_node.tag == _MERGE:
                merge_sources += (
                    value.value if isinstance(value, yaml.SequenceNode) else [value]
                )
            elif key_node.value == key:
                return value
        stack += reversed(merge_sources)
    return None
