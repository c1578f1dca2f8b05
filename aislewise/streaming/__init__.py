"""Incremental processing that updates tables as invoices, records and files arrive."""
