"""DataFrame-to-DataFrame operators: ingest, sites, clients, location,
sessions, ranking, audience breakdowns and the blocklist."""
