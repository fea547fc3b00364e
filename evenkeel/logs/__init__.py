"""Reports over the JSON logs of earlier apply and verification runs."""
