-- Every transaction with its optional identity record.
SELECT t.TransactionID, t.isFraud, t.TransactionDT, t.TransactionAmt, t.ProductCD, t.card1, t.addr1,
       t.P_emaildomain, i.DeviceType, i.id_31, i.DeviceInfo
FROM card_txn t LEFT JOIN card_identity i ON t.TransactionID = i.TransactionID
