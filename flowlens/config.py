"""Parameters of an exposure analysis."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ExposureConfig:
    """What to measure and how.

    ``parity`` reproduces the way the published report numbers were computed:
    product codes lose their leading zeros before prefix matching, and the
    "EU" bloc covers EFTA importers as well.
    """

    year: int = 2024
    flag_columns: tuple[str, ...] = ("Forced_Labor", "Forced_Child_Labor")
    flag_value: str = "X"
    eu_bloc: str = "EU"
    efta_bloc: str = "EFTA"
    eu_label: str = "EU"
    wide_label: str = "EEA"
    top_n: int = 20
    parity: bool = False
    # Largest small side, in rows, that is broadcast to every task. Larger
    # sides are joined with a shuffle instead.
    broadcast_row_limit: int = 2_000_000
    # Whether every side derived from the small input tables (countries,
    # listings, code map, blocs, overrides) is known to fit the limit. None
    # means unknown: each side is then counted before it is broadcast.
    dimensions_fit: bool | None = None

    def with_parity(self, parity: bool = True) -> "ExposureConfig":
        return replace(self, parity=parity)


DEFAULT = ExposureConfig()
PARITY = ExposureConfig(parity=True)
