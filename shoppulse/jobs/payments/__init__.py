"""Jobs that reconcile payments with receipts from payment providers."""
