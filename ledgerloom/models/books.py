"""Inputs shared by most queries, derived from a single source directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerloom.models.balances import build_balance_steps
from ledgerloom.models.invoice_dates import get_dated_invoices
from ledgerloom.models.organizations import build_organization_dimension
from ledgerloom.period import Period
from ledgerloom.sources.raw import RawTables


@dataclass(frozen=True)
class Ledger(RawTables):
    """The raw tables and the models derived from them. None of them is materialized."""

    @cached_property
    def dimension(self) -> DataFrame:
        return build_organization_dimension(self.organizations)

    @cached_property
    def dated(self) -> DataFrame:
        """The invoices with their frozen dates."""
        return get_dated_invoices(self.invoices, self.invoice_dates)

    def steps(self, period: Period | None, to_expand: bool = False) -> DataFrame:
        """Return the balance steps for ``period``, or through today if it is None."""
        return build_balance_steps(
            self.dimension, self.dated, period or Period(), to_expand=to_expand
        )
