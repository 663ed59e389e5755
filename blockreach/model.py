"""Domain model: technologies, customer categories and service levels.

An *offer* is one provider's claim that it can connect one location. A *location* is a building,
identified by its census block and its id. A *tier* is a download speed, upload speed and latency.
"""

from dataclasses import dataclass

# Residential, business and both, in tie-breaking order for equal offers.
CATEGORIES = ("R", "B", "X")
RESIDENTIAL_CATEGORIES = ("R", "X")

SERVED, UNDERSERVED, UNSERVED = 2, 1, 0

COPPER, CABLE, FIBER = 10, 40, 50
WIRED = (COPPER, CABLE, FIBER)
FIXED_WIRELESS = (70, 71, 72)

UNKNOWN_COMPANY = "Unknown"

LOCATION_KEY = ("block_geoid", "location_id")
OFFER_KEY = ("provider_id", "location_id", "technology", "category")
TIER_KEY = ("tech_name", "brand_name", "category", "download", "upload", "low_latency")

# Schema of an FCC fixed broadband availability file.
AVAILABILITY_COLUMNS = {
    "frn": "string",
    "provider_id": "string",
    "brand_name": "string",
    "location_id": "string",
    "technology": "bigint",
    "max_advertised_download_speed": "bigint",
    "max_advertised_upload_speed": "bigint",
    "low_latency": "bigint",
    "business_residential_code": "string",
    "state_usps": "string",
    "block_geoid": "string",
    "h3_res8_id": "string",
}


@dataclass(frozen=True)
class Technology:
    """A broadband access technology. Only eligible technologies count towards service statistics."""

    code: int
    name: str
    eligible: bool
    file_token: str

    @property
    def column(self) -> str:
        """The name of this technology's column in a block summary."""
        return self.name.lower()


# FCC fixed technology codes with their map layer name, eligibility and file name token.
# The order breaks ties between equal offers.
TECHNOLOGIES = (
    Technology(10, "Copper", True, "Copper"),
    Technology(40, "Cable", True, "Cable"),
    Technology(50, "Fiber", True, "FibertothePremises"),
    Technology(60, "GeoSat", False, "GSOSatellite"),
    Technology(61, "NGeoSt", False, "NGSOSatellite"),
    Technology(70, "UnlFWA", False, "UnlicensedFixedWireless"),
    Technology(71, "LicFWA", True, "LicensedFixedWireless"),
    Technology(72, "LBRFWA", True, "LBRFixedWireless"),
    Technology(0, "Other", False, "Other"),
)


@dataclass(frozen=True)
class Speed:
    """Download and upload speeds in Mbps."""

    download: int
    upload: int


@dataclass(frozen=True)
class ServiceRules:
    """Supported technologies, their eligibility and the minimum speeds for each service level."""

    technologies: tuple[Technology, ...] = TECHNOLOGIES
    served: Speed = Speed(100, 20)
    underserved: Speed = Speed(25, 3)

    @property
    def codes(self) -> list[int]:
        """All configured technology codes."""
        return [technology.code for technology in self.technologies]

    @property
    def eligible(self) -> list[Technology]:
        """The technologies that count towards service statistics."""
        return [technology for technology in self.technologies if technology.eligible]

    @property
    def columns(self) -> list[str]:
        """The technology columns of a block summary."""
        return [technology.column for technology in self.technologies]


DEFAULT_RULES = ServiceRules()
