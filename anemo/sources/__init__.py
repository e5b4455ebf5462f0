"""Sources: broker subscriptions, file stand-ins and catalog tables."""
