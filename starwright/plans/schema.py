"""The car-sales warehouse: feed fields, table definitions and cleaning constants."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# The fifteen CSV fields of a feed line, as named in the feed header, and the
# staging column each one becomes.
FEED_HEADER_TO_FIELD = {
    "Car_Ident": "car_ident",
    "Date": "date",
    "Customer_Name": "customer_name",
    "Document_Number": "document_number",
    "Gender": "gender",
    "Annual_Income": "annual_income",
    "Dealer_Name": "dealer_name",
    "Dealer_Region": "dealer_region",
    "Company": "company",
    "Model": "model",
    "Engine": "engine",
    "Transmission": "transmission",
    "Color": "color",
    "Body_Style": "body_style",
    "PriceUSD": "price_usd",
}
FEED_FIELDS = list(FEED_HEADER_TO_FIELD.values())

# Gender recode: whole value, exact case; any other value passes through.
GENDER_CODES = {"Male": "M", "Female": "F"}

# Income bands, right-closed: (0, 20000] Low, ..., (500000, 20000000] Top.
INCOME_BAND_EDGES = [0, 20_000, 80_000, 200_000, 500_000, 20_000_000]
INCOME_BAND_LABELS = ["Low", "Medium", "High", "Very High", "Top"]

ACTIVITY_TYPE = "PURCHASE"

# Declared text lengths of the warehouse columns loaded from the feed.
SHORT_TEXT_FIELDS = ("transmission", "color", "body_style")  # VARCHAR(50)
LONG_TEXT_FIELDS = ("customer_name", "car_ident", "company", "model", "engine", "dealer_name", "dealer_region")  # VARCHAR(255)
SHORT_TEXT_LENGTH = 50
LONG_TEXT_LENGTH = 255
GENDER_LENGTH = 1

STAGING_COLUMNS = [
    "source_file", "line_no", "date", "year", "month", "day", "quarter", "customer_name",
    "document_number", "gender", "annual_income", "income_category", "car_ident", "company",
    "model", "engine", "transmission", "color", "body_style", "dealer_name", "dealer_region",
    "price", "activity_type",
]

CUSTOMER_ATTRS = ["customer_name", "document_number", "gender", "annual_income", "income_category"]
CAR_ATTRS = ["car_ident", "company", "model", "engine", "transmission", "color", "body_style"]
DEALER_ATTRS = ["dealer_name", "dealer_region"]
TIME_ATTRS = ["date", "year", "month", "day", "quarter"]


@dataclass(frozen=True)
class Table:
    """A warehouse table: name, primary key and Spark DDL of its columns."""

    name: str
    key: str
    ddl: str
    links: dict[str, str] = field(default_factory=dict)  # foreign key -> dimension
    varchar: dict[str, int] = field(default_factory=dict)  # declared text lengths
    lookup_columns: tuple[tuple[str, ...], ...] = ()  # columns organised for lookups

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", self.ddl)]


DIM_TIME = Table(
    "dim_time", "date_id", "date_id bigint, date date, year int, month int, day int, quarter int",
    lookup_columns=(("date",),),
)
DIM_CUSTOMER = Table(
    "dim_customer", "customer_id",
    "customer_id bigint, customer_name string, document_number int, gender string, "
    "annual_income decimal(18,2), income_category string",
    varchar={"customer_name": 255, "gender": 1, "income_category": 255},
    lookup_columns=(("document_number",),),
)
DIM_CAR = Table(
    "dim_car", "car_id",
    "car_id bigint, car_ident string, company string, model string, engine string, "
    "transmission string, color string, body_style string",
    varchar={"car_ident": 255, "company": 255, "model": 255, "engine": 255, "transmission": 50, "color": 50, "body_style": 50},
    lookup_columns=(("car_ident",),),
)
DIM_DEALER = Table(
    "dim_dealer", "dealer_no", "dealer_no bigint, dealer_name string, dealer_region string",
    varchar={"dealer_name": 255, "dealer_region": 255},
    lookup_columns=(("dealer_name", "dealer_region"),),
)
FACT_SALES = Table(
    "fact_sales", "sale_id",
    "sale_id bigint, car_id bigint, date_id bigint, customer_id bigint, dealer_no bigint, price decimal(18,2)",
    links={"car_id": "dim_car", "date_id": "dim_time", "customer_id": "dim_customer", "dealer_no": "dim_dealer"},
    lookup_columns=(("car_id", "date_id", "customer_id", "dealer_no"),),
)
FACT_CUSTOMER_ACTIVITY = Table(
    "fact_customer_activity", "activity_cust_id",
    "activity_cust_id bigint, customer_name string, document_number int, gender string, "
    "annual_income decimal(18,2), date_id bigint, dealer_no bigint, car_id bigint, activity_type string",
    links={"date_id": "dim_time", "dealer_no": "dim_dealer", "car_id": "dim_car"},
    varchar={"customer_name": 255, "gender": 10, "activity_type": 50},
    lookup_columns=(("document_number",),),
)
FACT_DEALERS = Table(
    "fact_dealers", "dealer_id",
    "dealer_id bigint, dealer_name string, dealer_region string, date_id bigint, car_id bigint, customer_id bigint",
    links={"date_id": "dim_time", "car_id": "dim_car", "customer_id": "dim_customer"},
    varchar={"dealer_name": 255, "dealer_region": 255},
    lookup_columns=(("dealer_name", "dealer_region"),),
)
FACT_CARS = Table(
    "fact_cars", "car_id",
    "car_id bigint, car_ident string, company string, model string, engine string, transmission string, "
    "color string, body_style string, customer_id bigint, date_id bigint, dealer_no bigint",
    links={"customer_id": "dim_customer", "date_id": "dim_time", "dealer_no": "dim_dealer"},
    varchar={"car_ident": 255, "company": 255, "model": 255, "engine": 255, "transmission": 50, "color": 50, "body_style": 50},
    lookup_columns=(("car_ident",), ("company", "model")),
)

DIMENSIONS = [DIM_TIME, DIM_CUSTOMER, DIM_CAR, DIM_DEALER]
FACTS = [FACT_SALES, FACT_CUSTOMER_ACTIVITY, FACT_DEALERS, FACT_CARS]
TABLES = {t.name: t for t in DIMENSIONS + FACTS}
KEYS = {t.name: t.key for t in DIMENSIONS + FACTS}

# The natural key a dimension is looked up by, and what counts as its null member.
NATURAL_KEYS = {
    "dim_time": ["date"],
    "dim_customer": ["document_number"],
    "dim_car": ["car_ident"],
    "dim_dealer": ["dealer_name", "dealer_region"],
}
