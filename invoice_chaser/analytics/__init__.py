"""Read-only analyses of the snapshots, the ledger, the orders and the contact lists."""
