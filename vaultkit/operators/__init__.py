"""DataFrame operators: staging, links, sequences, history and audits."""
