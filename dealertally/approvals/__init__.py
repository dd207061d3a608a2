"""Processing of the finance emails that approve a period for payment."""
