"""Storage locations for a deployment's layers."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Lake:
    """A separate location for each layer, for stream checkpoints and for data test outcomes."""

    bronze: str
    silver: str
    enriched: str
    gold: str
    checkpoints: str
    outcomes: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Lake":
        """Create a lake whose locations default to `<root>/<field name>` unless overridden."""
        return cls(
            **{
                **{field.name: f"{root}/{field.name}" for field in fields(cls)},
                **overrides,
            }
        )
