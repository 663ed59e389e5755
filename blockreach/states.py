"""States, their folder names, and selections such as ``AL..AZ``."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

log = logging.getLogger(__name__)

TEST_STATE = "ZZ"


@dataclass(frozen=True, order=True)
class State:
    """A state or territory. States sort by FIPS code."""

    fips: str
    abbr: str
    name: str

    @property
    def folder(self) -> str:
        """The folder name for this state's input and output files."""
        return f"{self.fips}_{self.abbr}_{self.name}"

    @property
    def layer(self) -> str:
        """The path of this state's coverage layer relative to an output folder, without extension."""
        return f"{self.folder}/{self.fips}_{self.abbr}_BB"


# FIPS code, postal abbreviation and name (as used in paths) of the US states and territories,
# followed by the entry reserved for test data.
US_STATES = (
    State("01", "AL", "Alabama"),
    State("02", "AK", "Alaska"),
    State("04", "AZ", "Arizona"),
    State("05", "AR", "Arkansas"),
    State("06", "CA", "California"),
    State("08", "CO", "Colorado"),
    State("09", "CT", "Connecticut"),
    State("10", "DE", "Delaware"),
    State("11", "DC", "District_of_Columbia"),
    State("12", "FL", "Florida"),
    State("13", "GA", "Georgia"),
    State("15", "HI", "Hawaii"),
    State("16", "ID", "Idaho"),
    State("17", "IL", "Illinois"),
    State("18", "IN", "Indiana"),
    State("19", "IA", "Iowa"),
    State("20", "KS", "Kansas"),
    State("21", "KY", "Kentucky"),
    State("22", "LA", "Louisiana"),
    State("23", "ME", "Maine"),
    State("24", "MD", "Maryland"),
    State("25", "MA", "Massachusetts"),
    State("26", "MI", "Michigan"),
    State("27", "MN", "Minnesota"),
    State("28", "MS", "Mississippi"),
    State("29", "MO", "Missouri"),
    State("30", "MT", "Montana"),
    State("31", "NE", "Nebraska"),
    State("32", "NV", "Nevada"),
    State("33", "NH", "New_Hampshire"),
    State("34", "NJ", "New_Jersey"),
    State("35", "NM", "New_Mexico"),
    State("36", "NY", "New_York"),
    State("37", "NC", "North_Carolina"),
    State("38", "ND", "North_Dakota"),
    State("39", "OH", "Ohio"),
    State("40", "OK", "Oklahoma"),
    State("41", "OR", "Oregon"),
    State("42", "PA", "Pennsylvania"),
    State("44", "RI", "Rhode_Island"),
    State("45", "SC", "South_Carolina"),
    State("46", "SD", "South_Dakota"),
    State("47", "TN", "Tennessee"),
    State("48", "TX", "Texas"),
    State("49", "UT", "Utah"),
    State("50", "VT", "Vermont"),
    State("51", "VA", "Virginia"),
    State("53", "WA", "Washington"),
    State("54", "WV", "West_Virginia"),
    State("55", "WI", "Wisconsin"),
    State("56", "WY", "Wyoming"),
    State("60", "AS", "American_Samoa"),
    State("64", "FM", "Federated_States_of_Micronesia"),
    State("66", "GU", "Guam"),
    State("68", "MH", "Marshall_Islands"),
    State("69", "MP", "Northern_Mariana_Islands"),
    State("70", "PW", "Palau"),
    State("72", "PR", "Puerto_Rico"),
    State("74", "UM", "U.S._Minor_Outlying_Islands"),
    State("78", "VI", "U.S._Virgin_Islands"),
    State("99", "ZZ", "TestData"),
)


@dataclass(frozen=True)
class StateSelection:
    """The selected states in FIPS order, and the unknown abbreviations that were skipped."""

    states: tuple[State, ...]
    skipped: tuple[str, ...] = ()

    @property
    def fips_codes(self) -> list[str]:
        """The FIPS codes of the selected states."""
        return [state.fips for state in self.states]


def select_states(
    terms: Iterable[str] | None = None, known_states: Sequence[State] = US_STATES
) -> StateSelection:
    """Resolve abbreviations and inclusive ranges, defaulting to all states except the test entry.

    Ranges follow FIPS order, so ``AL..AZ`` is AL, AK and AZ. An unknown abbreviation is logged and
    skipped. A range that is reversed or has an unknown endpoint raises ``ValueError``.
    """
    if terms is None:
        return StateSelection(
            tuple(sorted(state for state in known_states if state.abbr != TEST_STATE))
        )
    fips_by_abbr = {state.abbr: state.fips for state in known_states}
    ranges, skipped = [], []
    for term in dict.fromkeys(terms):
        first, separator, last = term.partition("..")
        low, high = fips_by_abbr.get(first), fips_by_abbr.get(
            last if separator else first
        )
        if low and high and low <= high:
            ranges.append((low, high))
        elif separator:
            raise ValueError(
                f"{term!r} is not a range of two known states in FIPS order"
            )
        else:
            log.warning("Skipping unknown state %r", term)
            skipped.append(term)
    selected = (
        state
        for state in known_states
        if any(low <= state.fips <= high for low, high in ranges)
    )
    return StateSelection(tuple(sorted(selected)), tuple(skipped))
