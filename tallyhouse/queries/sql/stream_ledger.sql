SELECT * FROM build_ledger
