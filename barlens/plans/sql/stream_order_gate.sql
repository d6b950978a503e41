SELECT * FROM order_risk_gate
