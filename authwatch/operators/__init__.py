"""DataFrame-to-DataFrame operators: parsing, guards, policy, allowlist, replay, state steps, audit, geo."""
