"""Load mappings from TOML, JSON and YAML files whose keys match the fields of the mapping classes."""

import dataclasses
import json
import os
import re
import tomllib
from enum import Enum
from functools import cache
from importlib import resources
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from grantloom.plans.rules import MappingError
from grantloom.plans.spec import App


def load_mapping(path: str | os.PathLike) -> App:
    """Load a mapping file. In ``connect`` and ``write_back``, ``${NAME}`` expands to an environment variable."""
    path = Path(path)
    readers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _read_yaml,
        ".yml": _read_yaml,
    }
    if path.suffix not in readers:
        raise MappingError(
            f"a mapping file must end in one of {sorted(readers)}: {path}"
        )
    return mapping_from_dict(readers[path.suffix](path.read_text(encoding="utf-8")))


@cache
def bundled_mapping(name: str) -> App:
    """Load a mapping bundled with the library: ``cms``, ``app``, ``catalog``, ``database`` or ``hr``."""
    with resources.as_file(
        resources.files(__package__) / "mappings" / f"{name}.toml"
    ) as path:
        return load_mapping(path)


def mapping_from_dict(config: dict[str, Any]) -> App:
    """Build a mapping from plain dicts and lists, rejecting unknown keys and values of the wrong type.

    A query with ``use_query = NAME`` inherits missing keys from the top-level section ``queries.NAME``.
    """
    connection_keys = _convert_value(dict, config, "mapping").keys() & {
        "connect",
        "write_back",
    }
    config = config | {key: _expand_env_vars(config[key]) for key in connection_keys}
    shared_queries = _convert_value(
        dict[str, dict], config.pop("queries", {}), "mapping.queries"
    )
    return _convert_value(
        App, _resolve_shared_queries(config, shared_queries), "mapping"
    )


def _resolve_shared_queries(value: Any, shared_queries: dict[str, dict]) -> Any:
    if isinstance(value, list):
        return [_resolve_shared_queries(item, shared_queries) for item in value]
    if not isinstance(value, dict):
        return value
    section = {
        key: _resolve_shared_queries(item, shared_queries)
        for key, item in value.items()
    }
    if (
        name := section.pop("use_query", None)
    ) is not None and name not in shared_queries:
        raise MappingError(f"the mapping has no section queries.{name}")
    return shared_queries.get(name, {}) | section


def _read_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise MappingError(
            "YAML mappings need PyYAML; install it, or use TOML or JSON"
        ) from error
    return yaml.safe_load(text)


def _expand_env_vars(value: Any) -> Any:
    def get_env_var(placeholder: re.Match) -> str:
        if placeholder[1] not in os.environ:
            raise MappingError(
                f"the mapping needs the environment variable {placeholder[1]}"
            )
        return os.environ[placeholder[1]]

    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", get_env_var, value) if isinstance(value, str) else value
    )


def _convert_value(target_type: Any, value: Any, key_path: str) -> Any:
    """Convert a plain value to the annotated ``target_type``; ``key_path`` locates it in error messages."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if target_type is Any:
        return value
    if origin is UnionType:
        return (
            None
            if value is None
            else _convert_value(
                next(t for t in type_args if t is not NoneType), value, key_path
            )
        )
    if origin is tuple:
        return tuple(
            _convert_value(type_args[0], item, f"{key_path}[{i}]")
            for i, item in enumerate(_convert_value(list, value, key_path))
        )
    if origin is dict:
        return {
            key: _convert_value(type_args[1], item, f"{key_path}.{key}")
            for key, item in _convert_value(dict, value, key_path).items()
        }
    if dataclasses.is_dataclass(target_type):
        return _build_section(
            target_type, _convert_value(dict, value, key_path), key_path
        )
    if issubclass(target_type, Enum):
        if value not in list(target_type):
            raise MappingError(
                f"{key_path} must be one of {[member.value for member in target_type]}"
            )
        return target_type(value)
    if not isinstance(value, (int, float) if target_type is float else target_type):
        raise MappingError(
            f"{key_path} must be of type {target_type.__name__}, not {type(value).__name__}"
        )
    return value


def _build_section(section_cls: type, config: dict[str, Any], key_path: str) -> Any:
    field_types = get_type_hints(section_cls)
    if unknown_keys := config.keys() - field_types.keys():
        raise MappingError(f"{key_path} has unknown keys: {sorted(unknown_keys)}")
    values = {
        name: _convert_value(field_types[name], value, f"{key_path}.{name}")
        for name, value in config.items()
    }
    try:
        return section_cls(**values)
    except (TypeError, ValueError) as error:
        raise MappingError(f"{key_path}: {error}") from error
