"""Road hazard detection, traffic impact and patrol response times."""
