from skyloom.cli import main

main()
