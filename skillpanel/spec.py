"""Job configuration: which dimensions, which periods, which filters."""

from __future__ import annotations

from dataclasses import dataclass

# Years the delivery covers by default: 2007, then 2010 through 2020.
DEFAULT_YEARS = (2007, *range(2010, 2021))
DEFAULT_MONTHS = tuple(range(1, 13))


@dataclass(frozen=True)
class PanelSpec:
    """What a panel job groups by and which postings it keeps.

    dims:            posting columns every panel groups by (besides time).
    grain:           'year' groups by t; 'month' by t and m.
    years, months:   the delivery periods read.
    exclude_soc2:    major occupation groups removed (default: military, 55).
    exclude_naics2:  two-digit industry sectors removed (default: none).
    advertised_wages: keep only postings with a usable advertised wage and
                     add wage statistics to the summaries.
    rows_per_file:   read only the first n lines of each monthly file.
    """

    dims: tuple[str, ...] = ("naics3", "soc6")
    grain: str = "year"
    years: tuple[int, ...] = DEFAULT_YEARS
    months: tuple[int, ...] = DEFAULT_MONTHS
    exclude_soc2: tuple[str, ...] = ("55",)
    exclude_naics2: tuple[int, ...] = ()
    advertised_wages: bool = False
    rows_per_file: int | None = None

    def __post_init__(self):
        if self.grain not in ("year", "month"):
            raise ValueError(f"grain must be 'year' or 'month', not {self.grain!r}")
        if not self.dims:
            raise ValueError("dims must name at least one posting column")
        object.__setattr__(self, "dims", tuple(self.dims))
        object.__setattr__(self, "years", tuple(int(y) for y in self.years))
        object.__setattr__(self, "months", tuple(int(m) for m in self.months))
        object.__setattr__(self, "exclude_soc2", tuple(str(c) for c in self.exclude_soc2))
        object.__setattr__(self, "exclude_naics2", tuple(int(c) for c in self.exclude_naics2))

    @property
    def time_keys(self) -> tuple[str, ...]:
        return ("t",) if self.grain == "year" else ("t", "m")

    @property
    def cell_keys(self) -> tuple[str, ...]:
        return (*self.dims, *self.time_keys)

    @property
    def folder(self) -> str:
        """Output folder name: the dims, then 'y' or 'm', then '_wage' with wages."""
        name = "_".join(self.dims) + ("_y" if self.grain == "year" else "_m")
        return name + ("_wage" if self.advertised_wages else "")

    @property
    def prefix(self) -> str:
        """What table names begin with: tables of sample runs stand apart from those of full runs."""
        return "" if self.rows_per_file is None else "test_"

    def uses(self, fragment: str) -> bool:
        """True when any dim name contains ``fragment``; cleaning keys off this."""
        return any(fragment in d for d in self.dims)
