"""Models trained and applied on Spark. Only model parameters are collected to the driver."""
