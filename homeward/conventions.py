"""Export format settings for a shelter's source system. Onboarding a new source requires only configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from homeward.errors import InputError
from homeward.functions.text import normalize_name
from homeward.functions.times import STANDARD_FORMAT
from homeward.schemas import COLUMN_ALIASES, STAY_TYPES


@dataclass(frozen=True)
class SourceConventions:
    """Source-specific overrides of the main export format.

    ``aliases`` maps standard columns to extra headers, which take precedence over the defaults. ``null_tokens`` lists
    extra strings to read as null. ``time_formats`` are tried in order and use the ``parse_timestamp`` syntax.
    ``types`` maps normalized headers to Spark types; the types of other columns are inferred.
    """

    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    null_tokens: tuple[str, ...] = ()
    time_formats: tuple[str, ...] = (STANDARD_FORMAT,)
    types: Mapping[str, str] = field(default_factory=STAY_TYPES.copy)

    def __post_init__(self):
        if unknown := sorted(self.aliases.keys() - COLUMN_ALIASES.keys()):
            raise InputError(
                f"aliases for {', '.join(unknown)}; the standard columns are {', '.join(COLUMN_ALIASES)}"
            )

    @property
    def column_aliases(self) -> dict[str, tuple[str, ...]]:
        """Map each standard column to its normalized source headers, in priority order."""
        return {
            column: (
                *map(normalize_name, self.aliases.get(column, ())),
                *default_aliases,
            )
            for column, default_aliases in COLUMN_ALIASES.items()
        }

    @property
    def known_types(self) -> dict[str, str]:
        """Map headers to Spark types. Staging inputs stay strings to preserve leading zeros in IDs such as 007."""
        return {
            **self.types,
            **{
                alias: "string"
                for aliases in self.column_aliases.values()
                for alias in aliases
            },
        }


MAIN_EXPORT_CONVENTIONS = SourceConventions()
