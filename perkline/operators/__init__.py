"""DataFrame transformations for cohorts, features, audits and reports."""
