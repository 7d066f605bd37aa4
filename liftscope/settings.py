"""Validated, immutable, JSON-serializable settings."""

from __future__ import annotations

import dataclasses
import types
import typing
from collections.abc import Mapping
from typing import Any, ClassVar, Self


def require(condition: object, message: str) -> None:
    """Raise ``ValueError`` with ``message`` if ``condition`` is falsy."""
    if not condition:
        raise ValueError(message)


class Settings:
    """Base class for frozen settings dataclasses. ``kind`` is the discriminator for subtypes, such as learners."""

    kind: ClassVar[str | None] = None

    # Named presets that a config can reference in place of a kind.
    presets: ClassVar[Mapping[str, Settings]] = {}

    def to_dict(self) -> dict[str, Any]:
        discriminator = {"kind": self.kind} if self.kind else {}
        return discriminator | {
            field.name: _encode(getattr(self, field.name))
            for field in dataclasses.fields(self)
        }

    @classmethod
    def from_dict(cls, config: Mapping[str, Any] | str) -> Self:
        """Parse settings, rejecting unknown keys and invalid types. A string selects that kind with its defaults."""
        require(
            isinstance(config, (str, Mapping)),
            f"{cls.__name__} must be a mapping, not {config!r}",
        )
        values = {"kind": config} if isinstance(config, str) else dict(config)
        if values.get("kind") in cls.presets:
            preset = cls.presets[values.pop("kind")]
            values = preset.to_dict() | values
        target_cls, kinds = cls, cls.kinds()
        if "kind" in values or (kinds and not cls.kind):
            kind = values.pop("kind", None)
            require(
                kind in kinds,
                f"Unknown {cls.__name__} {kind!r}; choose from {sorted({*kinds, *cls.presets})}",
            )
            target_cls = kinds[kind]
        known_fields = {field.name for field in dataclasses.fields(target_cls)}
        require(
            known_fields >= values.keys(),
            f"Unknown settings of {target_cls.__name__}: {sorted(values.keys() - known_fields)}",
        )
        required_fields = {
            f.name
            for f in dataclasses.fields(target_cls)
            if f.default is f.default_factory is dataclasses.MISSING
        }
        require(
            values.keys() >= required_fields,
            f"Missing settings of {target_cls.__name__}: {sorted(required_fields - values.keys())}",
        )
        hints = typing.get_type_hints(target_cls)
        return target_cls(
            **{
                name: _decode(value, hints[name], name)
                for name, value in values.items()
            }
        )

    @classmethod
    def kinds(cls) -> dict[str, type[Self]]:
        """Return a mapping from kind to class for this class and all its subclasses."""
        subclasses_by_kind = {
            kind: kind_cls
            for subclass in cls.__subclasses__()
            for kind, kind_cls in subclass.kinds().items()
        }
        return subclasses_by_kind | ({cls.kind: cls} if cls.kind else {})


def _encode(value: Any) -> Any:
    if isinstance(value, Settings):
        return value.to_dict()
    if isinstance(value, Mapping):
        return {key: _encode(item) for key, item in value.items()}
    return (
        [_encode(item) for item in value] if isinstance(value, (list, tuple)) else value
    )


def _decode(value: Any, hint: Any, name: str) -> Any:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if hint is Any:
        return value
    if origin in (types.UnionType, typing.Union):
        return None if value is None else _decode(value, type_args[0], name)
    if origin is tuple:
        require(
            isinstance(value, (list, tuple)), f"{name} must be a list, not {value!r}"
        )
        return tuple(_decode(item, type_args[0], name) for item in value)
    if origin is Mapping:
        require(isinstance(value, Mapping), f"{name} must be a mapping, not {value!r}")
        return {
            str(key): _decode(item, type_args[1], name) for key, item in value.items()
        }
    if issubclass(hint, Settings):
        return hint.from_dict(value)
    require(
        type(value) is hint or (hint is float and type(value) is int),
        f"{name} must be of type {hint.__name__}, not {value!r}",
    )
    return hint(value)
