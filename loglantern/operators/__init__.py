"""DataFrame transformations for reports, alerts, audits and analyses."""
