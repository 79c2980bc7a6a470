SELECT customerID AS entity_id, tenure AS tenure_months FROM churn_extracts
