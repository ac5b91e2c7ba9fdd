"""Layouts of the ingested reports: file name prefix, header position and required columns.

A layout is an allowlist. Contact details, comments and any other column not listed here are never read.
"""

from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chairside.sources.workbooks import EXTENSION


class ContentType(Enum):
    """The type of data in a report column."""

    TEXT = "text"
    COUNT = "count"
    MONEY = "money"
    TIME = "time"
    NAME = "name"


class Field(NamedTuple):
    """A mapping from a required source heading to its target column."""

    heading: str
    column: str
    content: ContentType = ContentType.TEXT


@dataclass(frozen=True)
class Layout:
    """The schema of one kind of report. With ``header_row=None``, the header is detected by keywords."""

    kind: str
    file_prefix: str
    fields: tuple[Field, ...]
    header_row: int | None = 5
    dated_by: str | None = None

    @property
    def table(self) -> str:
        """The name of the raw table that the report loads into."""
        return f"raw_{self.kind}"

    @property
    def headings(self) -> list[str]:
        """The headings that a file must have to be accepted."""
        return [field.heading for field in self.fields]

    def fields_of(self, content_type: ContentType) -> list[Field]:
        """Return the fields with the given content type."""
        return [field for field in self.fields if field.content is content_type]

    def matches_file(self) -> Column:
        """Return whether ``file_name`` has this layout's prefix and the workbook extension (case-sensitive)."""
        return F.col("file_name").startswith(self.file_prefix) & F.col(
            "file_name"
        ).endswith(EXTENSION)


# File names and headings as the booking system exports them.
TRANSACTIONS = Layout(
    "transactions",
    "TransactionList",
    (
        Field("Checkout Date", "checkout_date", ContentType.TIME),
        Field("Transaction ID", "transaction_id"),
        Field("Appointment Date", "appointment_date", ContentType.TIME),
        Field("Service/Product/GC/Package/Membership/Class", "item"),
        Field("Transaction Type", "transaction_type"),
        Field("Source", "source"),
        Field("Qty", "qty", ContentType.COUNT),
        Field("Price", "price", ContentType.MONEY),
        Field("Tax", "tax", ContentType.MONEY),
        Field("Tip", "tip", ContentType.MONEY),
        Field("Disc", "discount", ContentType.MONEY),
        Field("Amt Paid", "amount_paid", ContentType.MONEY),
        Field("Customer", "client_id", ContentType.NAME),
        Field("Sold By", "stylist_id", ContentType.NAME),
    ),
    header_row=None,
    dated_by="checkout_date",
)
CUSTOMERS = Layout(
    "customers",
    "Customers_",
    (
        Field("Name", "client_id", ContentType.NAME),
        Field("Customer Since", "customer_since", ContentType.TIME),
        Field("Last Visit", "last_visit", ContentType.TIME),
        Field("Gender", "gender"),
        Field("Online Booking", "online_booking"),
        Field("App. Booked", "appts_booked", ContentType.COUNT),
        Field("Check-Ins", "check_ins", ContentType.COUNT),
        Field("Amount Paid", "lifetime_paid", ContentType.MONEY),
        Field("No Shows/Cancel", "no_shows_cancels"),
    ),
)
CANCELLATIONS = Layout(
    "cancellations",
    "Cancellation",
    (
        Field("Customer", "client_id", ContentType.NAME),
        Field("Service Provider", "stylist_id", ContentType.NAME),
        Field("Appointment Date", "appointment_date", ContentType.TIME),
        Field("Status", "status"),
        Field("Status Changed Date", "status_changed_date", ContentType.TIME),
        Field("Service Name", "service_name"),
    ),
)
SERVICES = Layout(
    "services",
    "Services_Classes",
    (
        Field("Services/Classes", "service_name"),
        Field("No of Appointments/Classes", "n_appointments", ContentType.COUNT),
        Field("No of Attendees", "n_attendees", ContentType.COUNT),
        Field("Service Sale", "service_sales", ContentType.MONEY),
        Field("Service Add-on Sale", "addon_sales", ContentType.MONEY),
        Field("Cost To Business", "cost_to_business", ContentType.MONEY),
        Field("Average Sale", "avg_sale", ContentType.MONEY),
    ),
)

# Order matters: pseudonym numbers are assigned to names from these reports in this order.
LAYOUTS = (TRANSACTIONS, CUSTOMERS, CANCELLATIONS, SERVICES)
