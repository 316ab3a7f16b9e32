"""DataFrame-to-DataFrame operators of the profile job and its audits and reports."""
