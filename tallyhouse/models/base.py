"""Serialization interface used by the model store."""

from __future__ import annotations

from dataclasses import fields, is_dataclass
from typing import Any, Self, get_type_hints


class SavedModel:
    """Base class for dataclasses whose fields are JSON-serializable values or other saved models."""

    def to_document(self, model_dir: str) -> dict[str, Any]:
        """Serialize the model to a JSON-compatible dict. Subclasses write non-JSON artifacts to ``model_dir``."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        return {
            name: v.to_document(model_dir) if is_dataclass(v) else v
            for name, v in values.items()
        }

    @classmethod
    def from_document(cls, document: dict[str, Any], model_dir: str) -> Self:
        types = get_type_hints(cls)
        return cls(
            **{
                name: (
                    types[name].from_document(value, model_dir)
                    if is_dataclass(types[name])
                    else value
                )
                for name, value in document.items()
            }
        )
