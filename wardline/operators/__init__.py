"""Table operators of the service: reports, listings, intake, lifecycle, dispatch and outbox."""
